WITH edits AS (SELECT *, request_id AS id, NULL AS status FROM edit_requests)
SELECT request_id, numero_ticket, n_changes,
       CASE WHEN n_changes = 0 THEN 'no_change'
            WHEN user_role IS DISTINCT FROM 'admin' THEN 'queued'
            WHEN n_columns = 0 THEN 'no_column'
            WHEN bad_value THEN 'bad_value'
            WHEN numero_ticket IN (SELECT numero_ticket FROM tickets) THEN 'applied'
            ELSE 'no_ticket' END AS outcome
FROM edits JOIN {{assessed_edits}} USING (id)
