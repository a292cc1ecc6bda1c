WITH stacked AS (
    SELECT 'a' AS side, * FROM tickets SEMI JOIN ticket_updates USING (numero_ticket)
    UNION ALL BY NAME
    SELECT 'b' AS side, * FROM ticket_updates SEMI JOIN tickets USING (numero_ticket)
),
compared AS (
    SELECT side, numero_ticket, etat, client, criticite, famille_probleme, date_cloture,
           coalesce(round(try_cast(duree_traitement_mn_oceane::VARCHAR AS DECIMAL(38, 18)), 1)::DOUBLE,
                    duree_traitement_mn_oceane) AS duree_traitement_mn_oceane
    FROM stacked
),
a AS (SELECT * EXCLUDE (side) FROM compared WHERE side = 'a'),
b AS (SELECT * EXCLUDE (side) FROM compared WHERE side = 'b')
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
