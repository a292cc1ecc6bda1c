WITH uses AS (
    SELECT message_offset, raw_name, column_name,
           max(place) < max(max(place)) OVER (PARTITION BY message_offset, column_name) AS shadowed
    FROM {{message_fields}}
    GROUP BY message_offset, raw_name, column_name
)
SELECT raw_name, column_name, column_name IN (SELECT column_name FROM {{ticket_columns}}) AS is_known,
       count(*) AS n_messages, count(*) FILTER (shadowed) AS n_shadowed
FROM uses
GROUP BY raw_name, column_name
