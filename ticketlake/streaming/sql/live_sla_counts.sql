SELECT client, year_cloture, month(date_cloture)::INT AS month_no, count(*) AS n_tickets,
       count(*) FILTER ({{breach_condition}}) AS n_breaches
FROM {{updated_tickets}}
WHERE client IS NOT NULL AND year_cloture IS NOT NULL AND date_cloture IS NOT NULL
GROUP BY ALL
