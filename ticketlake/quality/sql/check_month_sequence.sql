SELECT client, month_start, lag(month_start) OVER (PARTITION BY client ORDER BY month_start) AS previous_month,
       (date_diff('month', previous_month, month_start) - 1)::INT AS n_missing
FROM (SELECT DISTINCT client, date_trunc('month', date_cloture)::DATE AS month_start FROM tickets)
WHERE month_start IS NOT NULL
QUALIFY n_missing <> 0
