SELECT client, site_client, service, date_debut_ticket, count(*) AS n, min(numero_ticket) AS first_ticket,
       max(numero_ticket) AS last_ticket
FROM tickets
GROUP BY ALL
HAVING n > 1
