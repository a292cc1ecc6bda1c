WITH edits AS (SELECT * FROM edit_queue)
SELECT id, field, t.numero_ticket, status, old_value, new_value
FROM edits JOIN {{edited_tickets}} t USING (id) JOIN {{changed_fields}} USING (id)
