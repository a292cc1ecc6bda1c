SELECT numero_ticket, column_name, bad_value,
       CASE WHEN bad_value < if(column_name LIKE 'week%' OR column_name = 'duree_retablissement_mn', 1, 0) THEN 'low'
            WHEN column_name LIKE 'week%' AND bad_value > 53 THEN 'high'
            WHEN column_name LIKE 'duree_traitement%' AND bad_value > 43200 THEN 'high' END AS side
FROM tickets
UNPIVOT (bad_value FOR column_name IN (
    duree_traitement_mn_oceane, duree_traitement_mn_global, duree_gel_mn, duree_retablissement_mn,
    week_creation, week_cloture
))
WHERE side IS NOT NULL
