WITH counts AS (
    SELECT client, site_client, count(*) AS n
    FROM {{scoped_tickets}} WHERE site_client IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY client ORDER BY n DESC, site_client))::INT AS position FROM counts
)
SELECT client, site_client, position, n FROM ranked WHERE position <= 10
