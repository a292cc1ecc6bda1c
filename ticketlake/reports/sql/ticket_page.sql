SELECT row_number() OVER (ORDER BY date_cloture DESC NULLS LAST, numero_ticket) AS position,
       numero_ticket, client, site_client, criticite, date_cloture
FROM tickets
QUALIFY position BETWEEN 201 AND 300
