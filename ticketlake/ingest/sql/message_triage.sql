WITH read AS (
    SELECT message_offset,
           any_value(value) FILTER (column_name = 'numero_ticket') AS numero_ticket,
           any_value(value) FILTER (column_name = 'etat') AS etat,
           arg_min(column_name, place) FILTER (length(value) > max_length) AS too_long
    FROM {{message_values}}
    GROUP BY message_offset
),
screened AS (
    SELECT *, CASE WHEN object IS NULL THEN 'malformed'
                   WHEN NOT {{closed_condition}} THEN 'not_closed'
                   WHEN numero_ticket IS NULL THEN 'no_key'
                   WHEN too_long IS NOT NULL THEN 'too_long' END AS reason
    FROM {{message_objects}} LEFT JOIN read USING (message_offset)
)
SELECT message_offset, numero_ticket,
       coalesce(reason, if(message_offset = max(message_offset) OVER (PARTITION BY numero_ticket, reason),
                           'stored', 'superseded')) AS outcome,
       if(reason = 'too_long', too_long, NULL) AS bad_column
FROM screened
