-- The ticket columns with their place in the table, their type and their length limit.
SELECT column_name, row_number() OVER () AS place, column_type,
       CASE WHEN column_type <> 'VARCHAR' THEN NULL
            WHEN column_name IN ('description', 'detail_service', 'cause_retard_gtr', 'action_resolution',
                                 'detail_probleme') THEN NULL
            WHEN column_name IN ('etat', 'categ', 'niveau_resolution') THEN 100
            WHEN column_name = 'criticite' THEN 50
            ELSE 255 END AS max_length
FROM (DESCRIBE tickets)
