SELECT numero_ticket, 'restored_after_start' AS rule, client FROM tickets WHERE date_retablissement < date_debut_ticket
UNION ALL
SELECT numero_ticket, 'closed_after_creation', client FROM tickets WHERE date_cloture < date_creation
UNION ALL
SELECT numero_ticket, 'year_matches_date', client FROM tickets WHERE year_cloture <> year(date_cloture)
UNION ALL
SELECT numero_ticket, 'durations_add_up', client FROM tickets
WHERE duree_traitement_mn_global <> duree_traitement_mn_oceane::BIGINT + duree_gel_mn
