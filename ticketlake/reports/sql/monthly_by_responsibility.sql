WITH scoped AS {{scoped_tickets}},
years AS (SELECT DISTINCT client, unnest([2023, 2024]) AS year FROM scoped),
months AS (SELECT *, unnest(range(1, 13))::INT AS month_no FROM years),
grid AS (SELECT *, unnest(['Opérateur', 'Client', 'Autres']) AS responsibility FROM months)
SELECT g.client, g.year, g.month_no, g.responsibility, count(t.client) AS n
FROM grid g
LEFT JOIN scoped t
    ON t.client = g.client AND t.year_cloture = g.year AND t.month_no = g.month_no
    AND t.responsibility = g.responsibility
GROUP BY ALL
