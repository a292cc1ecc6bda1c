WITH edits AS (SELECT * FROM edit_queue WHERE status = 'PENDING'),
differences AS (
    SELECT id, list({'field': field, 'old_value': old_value, 'new_value': new_value} ORDER BY field) AS found
    FROM {{image_fields}}
    WHERE in_old AND old_value IS DISTINCT FROM new_value
    GROUP BY id
)
SELECT id, utilisateur, shown_ticket AS numero_ticket, coalesce(len(found), 0)::INT AS n_changes,
       coalesce(found, []) AS changes, count(*) OVER () AS n_pending
FROM edits JOIN {{edited_tickets}} USING (id) LEFT JOIN differences USING (id)
