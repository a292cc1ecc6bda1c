WITH edits AS (SELECT * FROM edit_queue WHERE status = 'PENDING'),
fields AS (SELECT * REPLACE (if(in_old, old_value, '') AS old_value) FROM {{image_fields}})
SELECT id, field, utilisateur, shown_ticket AS numero_ticket, old_value, new_value
FROM edits JOIN {{edited_tickets}} USING (id) JOIN fields USING (id)
WHERE in_new AND NOT starts_with(field, '__') AND old_value IS DISTINCT FROM new_value
