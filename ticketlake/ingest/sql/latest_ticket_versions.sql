SELECT *, count(*) OVER (PARTITION BY numero_ticket) AS n_versions
FROM ticket_updates
WHERE numero_ticket IS NOT NULL
QUALIFY arrival = max(arrival) OVER (PARTITION BY numero_ticket)
