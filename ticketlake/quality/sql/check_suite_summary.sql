WITH column_names AS (
    SELECT lower(column_name) AS name FROM (DESCRIBE tickets)
    UNION ALL SELECT lower(column_name) FROM (DESCRIBE ticket_updates)
),
results AS (
    SELECT 'ticket_key_unique' AS check_name, 'tickets' AS table_name, count(*) AS failures
    FROM (SELECT 1 FROM tickets GROUP BY numero_ticket HAVING count(numero_ticket) > 1)
    UNION ALL
    SELECT 'client_not_null', 'tickets', count(*) FROM tickets WHERE client IS NULL
    UNION ALL
    SELECT 'blocking_has_duration', 'tickets', count(*)
    FROM tickets WHERE criticite = 'Bloquant' AND duree_traitement_mn_oceane IS NULL
    UNION ALL
    SELECT 'pause_not_negative', 'tickets', count(*) FROM tickets WHERE duree_gel_mn < 0
    UNION ALL
    SELECT 'update_key_unique', 'ticket_updates', count(*)
    FROM (SELECT 1 FROM ticket_updates GROUP BY numero_ticket HAVING count(numero_ticket) > 1)
    UNION ALL
    SELECT 'severity_accepted', 'ticket_updates', count(DISTINCT criticite)
    FROM ticket_updates WHERE criticite NOT IN ('Mineur', 'Majeur', 'Bloquant')
    UNION ALL
    SELECT 'columns_match', 'ticket_updates', count(*)
    FROM (SELECT 1 FROM column_names GROUP BY name HAVING count(*) = 1)
    UNION ALL
    SELECT 'decision_has_edit', 'edit_decisions', count(*)
    FROM edit_decisions WHERE edit_id NOT IN (SELECT id FROM edit_queue)
)
SELECT *, CASE WHEN failures = 0 THEN 'pass'
               WHEN failures > 100 OR check_name LIKE '%unique' THEN 'error'
               ELSE 'warn' END AS status
FROM results
