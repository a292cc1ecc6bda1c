SELECT column_name, regexp_replace(value, '[0-9]', '9', 'g') AS shape, count(*) AS n_messages, min(value) AS example
FROM {{message_values}}
WHERE value IS NOT NULL
    AND CASE column_type
        WHEN 'TIMESTAMP' THEN {{iso_timestamp}} IS NULL
        WHEN 'INTEGER' THEN try_cast(try_cast(value AS DOUBLE) AS INT) IS NULL
            AND NOT (column_name = 'gtr_respectee' AND value IN ('Oui', 'Non'))
    END
GROUP BY ALL
