SELECT *, {{client_share}} AS pct
FROM (SELECT client, if(breach, 'NOK', 'OK') AS sla_status, count(*) AS n FROM {{scoped_tickets}} GROUP BY ALL)
