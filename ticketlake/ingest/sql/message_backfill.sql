WITH texts AS (
    SELECT *, if(regexp_full_match(value, '\s*[-+]?[\d.]+([eE][-+]?\d+)?\s*'), try_cast(value AS DOUBLE), NULL) AS number
    FROM {{message_values}}
    SEMI JOIN (SELECT * FROM {{message_triage}} WHERE outcome = 'stored') USING (message_offset)
),
typed AS (
    SELECT map(list(column_name), list(value)) AS s,
           map(list(column_name), list({{iso_timestamp}})) AS t,
           map(list(column_name), list(try_cast(
               CASE WHEN starts_with(column_name, 'duree') THEN round_even(number, 0)
                    WHEN column_name = 'gtr_respectee' AND value IN ('Oui', 'Non') THEN (value = 'Oui')::INT
                    ELSE trunc(number) END AS INT))) AS i
    FROM texts
    GROUP BY message_offset
)
SELECT s['numero_ticket'] AS numero_ticket, s['etat'] AS etat, t['date_debut_ticket'] AS date_debut_ticket,
       t['date_creation'] AS date_creation, t['date_retablissement'] AS date_retablissement,
       t['date_cloture'] AS date_cloture, s['description'] AS description, s['id'] AS id,
       s['client'] AS client, s['site_client'] AS site_client, s['categ'] AS categ,
       s['criticite'] AS criticite, i['week_creation'] AS week_creation,
       i['year_creation'] AS year_creation, i['week_cloture'] AS week_cloture,
       i['year_cloture'] AS year_cloture, s['service'] AS service, s['detail_service'] AS detail_service,
       s['niveau_resolution'] AS niveau_resolution,
       i['duree_traitement_mn_oceane'] AS duree_traitement_mn_oceane,
       i['duree_traitement_mn_global'] AS duree_traitement_mn_global,
       i['duree_retablissement_mn'] AS duree_retablissement_mn, i['duree_gel_mn'] AS duree_gel_mn,
       i['gtr_respectee'] AS gtr_respectee, s['cause_retard_gtr'] AS cause_retard_gtr,
       s['action_resolution'] AS action_resolution, s['famille_probleme'] AS famille_probleme,
       s['detail_probleme'] AS detail_probleme, s['acces_last_mile'] AS acces_last_mile, s['rsp'] AS rsp,
       s['site_client_corresp_local_2'] AS site_client_corresp_local_2, t['dms'] AS dms,
       s['type_produit'] AS type_produit, s['type_ticket'] AS type_ticket, s['engagement'] AS engagement,
       s['source_file'] AS source_file, TIMESTAMP '2025-10-01' AS ingestion_timestamp
FROM typed
