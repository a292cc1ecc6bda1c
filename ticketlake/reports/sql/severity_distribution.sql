SELECT *, {{client_share}} AS pct
FROM (SELECT client, criticite, count(*) AS n FROM {{scoped_tickets}} WHERE criticite IS NOT NULL GROUP BY ALL)
