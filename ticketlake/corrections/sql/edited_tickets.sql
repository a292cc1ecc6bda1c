-- For the caller's table "edits": the ticket that each addresses, and how listings show it.
SELECT edits.id, old_value AS numero_ticket, if(in_old, old_value, 'N/A') AS shown_ticket
FROM edits LEFT JOIN {{image_fields}} f ON f.id = edits.id AND field = 'numero_ticket'
