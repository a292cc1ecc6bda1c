WITH chosen AS (SELECT * FROM {{classified_tickets}} WHERE client IS NOT NULL AND year_cloture IN (2022, 2023, 2024)),
positions AS (SELECT DISTINCT client, unnest(range(18))::INT AS position FROM chosen),
grid AS (
    SELECT *, [1, 2, 3, 10, 11, 12][position // 3 + 1] AS month_no, 2022 + position % 3 AS year,
           unnest(['Mineur', 'Majeur', 'Bloquant']) AS series
    FROM positions
)
SELECT g.client, g.series, g.position, {{french_months}}[g.month_no] || ' (' || (g.year - 2000) || ')' AS label,
       count(t.client) AS n
FROM grid g
LEFT JOIN chosen t
    ON t.client = g.client AND t.year_cloture = g.year AND t.month_no = g.month_no
    AND t.criticite = g.series AND t.incident
GROUP BY ALL
