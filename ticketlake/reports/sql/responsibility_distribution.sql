SELECT *, {{client_share}} AS pct
FROM (SELECT client, responsibility, count(*) AS n FROM {{scoped_tickets}} GROUP BY ALL)
