SELECT 'year' AS kind, year_cloture::VARCHAR AS choice, row_number() OVER (ORDER BY year_cloture) AS position
FROM tickets WHERE year_cloture IS NOT NULL GROUP BY year_cloture
UNION ALL
SELECT 'client', client, row_number() OVER (ORDER BY client)
FROM tickets WHERE client IS NOT NULL GROUP BY client
