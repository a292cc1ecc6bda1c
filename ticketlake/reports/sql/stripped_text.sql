-- An expression: the column "text" without surrounding Unicode white space.
regexp_replace(text, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')
