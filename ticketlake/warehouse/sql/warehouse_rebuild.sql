WITH clients AS {{dim_client}},
fact AS {{fct_tickets}},
days AS (SELECT unnest(range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE::VARCHAR AS day),
cells AS (
    SELECT 'dim_client' AS model, 'dim_client_id' AS column_name, dim_client_id AS value FROM clients
    UNION ALL SELECT 'dim_client', 'client', client FROM clients
    UNION ALL SELECT 'dim_date', unnest(['dim_date_id', 'date_complete']), day FROM days
    UNION ALL SELECT 'fct_tickets', 'ticket_id', ticket_id FROM fact
),
counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
results AS (
    SELECT model, column_name, 'not_null' AS check_name, count(*) AS n_rows, count(*) - count(value) AS failures
    FROM cells GROUP BY ALL
    UNION ALL
    SELECT model, column_name, 'unique', sum(n)::BIGINT, count(value) FILTER (n > 1)
    FROM counts WHERE column_name <> 'client' GROUP BY ALL
    UNION ALL
    SELECT 'fct_tickets', 'dim_client_id', 'relationships', count(*),
           count(*) FILTER (dim_client_id NOT IN (SELECT dim_client_id FROM clients))
    FROM fact
    UNION ALL
    SELECT 'fct_tickets', 'dim_date_creation_id', 'relationships', count(*),
           count(*) FILTER (dim_date_creation_id::VARCHAR NOT IN (SELECT day FROM days))
    FROM fact
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
