WITH clients AS (SELECT DISTINCT client FROM tickets WHERE client IS NOT NULL AND year_cloture IN (2023, 2024)),
years AS (SELECT *, unnest([2023, 2024]) AS year FROM clients),
grid AS (SELECT *, unnest(range(1, 13))::INT AS month_no FROM years)
SELECT g.client, g.year, g.month_no, {{french_months}}[g.month_no] AS month_name, count(t.client) AS n
FROM grid g
LEFT JOIN {{scoped_tickets}} t
    ON t.client = g.client AND t.year_cloture = g.year AND t.month_no = g.month_no AND t.incident
GROUP BY ALL
