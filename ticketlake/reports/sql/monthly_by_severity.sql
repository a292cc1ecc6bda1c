WITH grid AS (
    SELECT client, year, month_no, unnest(['Mineur', 'Majeur', 'Bloquant']) AS criticite FROM {{monthly_incidents}}
)
SELECT g.client, g.year, g.month_no, g.criticite, count(t.client) AS n
FROM grid g
LEFT JOIN {{scoped_tickets}} t
    ON t.client = g.client AND t.year_cloture = g.year AND t.month_no = g.month_no
    AND t.criticite = g.criticite AND t.incident
GROUP BY ALL
