-- One row per key of each message, with the column that the key stands for.
WITH entries AS (
    SELECT message_offset, unnest(json_keys(object)) AS raw_name, unnest(json_extract_string(object, '$.*')) AS value,
           generate_subscripts(json_keys(object), 1) AS place
    FROM {{message_objects}}
),
split AS (
    SELECT raw_name, regexp_extract_all(lower(replace(strip_accents(raw_name), '°', 'o')), '[a-z0-9]+') AS all_words
    FROM (SELECT DISTINCT raw_name FROM entries)
),
kept AS (
    SELECT raw_name,
           [if(all_words[i] IN ('no', 'num'), 'numero', all_words[i]) FOR i IN range(1, len(all_words) + 1)
            IF i IN (1, len(all_words)) OR all_words[i] NOT IN ('de', 'du', 'd')] AS words,
           coalesce(array_to_string(words, '_'), '') AS joined
    FROM split
)
SELECT entries.*,
       if(joined IN ('id_ticket', 'noticket', 'numticket', 'numeroticket') OR list_has_all(words, ['numero', 'ticket']),
          'numero_ticket', joined) AS column_name
FROM entries JOIN kept USING (raw_name)
