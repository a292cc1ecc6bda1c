SELECT * REPLACE (year(date_cloture)::INT AS year_cloture), {{french_months}}[month(date_cloture)] AS month_clos
FROM tickets
WHERE tickets.year_cloture = 2024
