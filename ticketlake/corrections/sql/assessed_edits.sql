-- For the caller's table "edits": its changes, those to ticket columns, and whether any value is unfit.
WITH changes AS (
    SELECT *, new_value AS value, count(*) OVER (PARTITION BY field, new_value) AS n_seeking
    FROM {{changed_fields}} LEFT JOIN {{ticket_columns}} ON field = column_name
),
checked AS (
    SELECT id, count(*) AS n_changes, count(column_name) AS n_columns,
           bool_or(CASE WHEN length(value) > max_length THEN true
                        WHEN field = 'numero_ticket'
                            THEN value IS NULL OR n_seeking > 1 OR value IN (SELECT numero_ticket FROM tickets)
                        WHEN value IS NULL THEN false
                        WHEN column_type = 'INTEGER'
                            THEN NOT regexp_full_match(value, '\s*[-+]?\d+\s*') OR try_cast(value AS INT) IS NULL
                        WHEN column_type = 'TIMESTAMP' THEN {{iso_timestamp}} IS NULL
                        ELSE false END) AS bad_value
    FROM changes
    GROUP BY id
)
SELECT id, edits.status, t.numero_ticket, coalesce(n_changes, 0)::INT AS n_changes,
       coalesce(n_columns, 0) AS n_columns, coalesce(bad_value, false) AS bad_value
FROM edits JOIN {{edited_tickets}} t USING (id) LEFT JOIN checked USING (id)
