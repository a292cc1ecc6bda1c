SELECT 'tickets' AS source_table, * EXCLUDE (description) FROM tickets WHERE criticite = 'Bloquant'
UNION ALL BY NAME
SELECT 'ticket_updates' AS source_table, * EXCLUDE (description) FROM ticket_updates WHERE criticite = 'Bloquant'
