-- An expression: the column "value" as a timestamp if it is one in ISO form.
if(regexp_full_match(value, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?'),
   try_cast(value AS TIMESTAMP), NULL)
