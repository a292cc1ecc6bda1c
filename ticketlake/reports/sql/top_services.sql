WITH counts AS (
    SELECT client, service, count(*) AS n
    FROM {{scoped_tickets}} WHERE service IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY client ORDER BY n DESC, service))::INT AS position FROM counts
)
SELECT client, service, position, n, {{client_share}} AS pct FROM ranked WHERE position <= 5
