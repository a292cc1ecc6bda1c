WITH counts AS (
    SELECT client, famille_probleme, count(*) AS n
    FROM {{scoped_tickets}} WHERE famille_probleme IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY client ORDER BY n DESC, famille_probleme))::INT AS position FROM counts
)
SELECT client, famille_probleme, position, n FROM ranked WHERE position <= 10
