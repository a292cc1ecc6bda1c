SELECT numero_ticket, id, date_debut_ticket, date_retablissement, lead(date_debut_ticket) OVER line AS next_start,
       coalesce(date_debut_ticket < date_retablissement, false) AS valid_range,
       lead(numero_ticket) OVER line IS NULL OR coalesce(date_retablissement <= next_start, false) AS clear_of_next
FROM tickets
WHERE id <> ''
WINDOW line AS (PARTITION BY id ORDER BY date_debut_ticket NULLS LAST, date_retablissement NULLS LAST, numero_ticket)
QUALIFY NOT valid_range OR NOT clear_of_next
