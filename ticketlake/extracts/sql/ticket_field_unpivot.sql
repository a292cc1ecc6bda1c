SELECT numero_ticket, client, field_name, field_value
FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (
    criticite, engagement, duree_traitement_mn_oceane, duree_traitement_mn_global, duree_retablissement_mn,
    duree_gel_mn, gtr_respectee
))
