WITH edits AS (SELECT * FROM edit_queue WHERE status = 'PENDING')
SELECT id, e.numero_ticket, utilisateur
FROM edits JOIN {{edited_tickets}} e USING (id)
WHERE e.numero_ticket IS NOT NULL
    AND e.numero_ticket NOT IN (SELECT numero_ticket FROM tickets WHERE {{closed_condition}})
