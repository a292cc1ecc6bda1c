SELECT client, count(*) AS n_rows, min(numero_ticket) AS first_ticket, max(numero_ticket) AS last_ticket,
       sum(duree_traitement_mn_oceane)::BIGINT AS total_minutes, ceil(count(*) / 50000)::INT AS n_files
FROM {{scoped_tickets}}
WHERE month_no NOT BETWEEN 7 AND 9
GROUP BY client
