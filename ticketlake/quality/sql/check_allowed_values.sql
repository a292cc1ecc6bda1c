SELECT rule, column_name, bad_value, count(*) AS n
FROM (
    SELECT 'accepted' AS rule, 'criticite' AS column_name, criticite AS bad_value
    FROM tickets WHERE criticite NOT IN ('Mineur', 'Majeur', 'Bloquant')
    UNION ALL SELECT 'accepted', 'etat', etat FROM tickets WHERE etat NOT IN ('Clos', 'Clos pour tableaux de bord')
    UNION ALL SELECT 'accepted', 'gtr_respectee', gtr_respectee::VARCHAR FROM tickets WHERE gtr_respectee NOT IN (0, 1)
    UNION ALL SELECT 'not_accepted', 'client', client FROM tickets WHERE client = 'Inconnu'
    UNION ALL SELECT 'not_accepted', 'site_client', site_client FROM tickets WHERE site_client = 'Inconnu'
    UNION ALL SELECT 'not_accepted', 'type_ticket', type_ticket FROM tickets WHERE type_ticket = 'Test'
)
GROUP BY ALL
