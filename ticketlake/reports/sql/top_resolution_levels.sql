WITH counts AS (
    SELECT client, niveau_resolution, count(*) AS n
    FROM {{scoped_tickets}} WHERE niveau_resolution IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY client ORDER BY n DESC, niveau_resolution))::INT AS position FROM counts
)
SELECT client, niveau_resolution, position, n, {{client_share}} AS pct FROM ranked WHERE position <= 5
