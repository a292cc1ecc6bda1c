-- For the caller's tables "edits" and "applied": the tickets after the applied edits.
-- A new value is wrapped in a list, so that a change to null differs from no change.
WITH cells AS (
    SELECT numero_ticket, field, arg_max([new_value], id) AS value
    FROM {{changed_fields}} JOIN applied USING (id)
    GROUP BY ALL
),
patches AS (SELECT numero_ticket AS original, map(list(field), list(value)) AS patch FROM cells GROUP BY ALL)
SELECT
    coalesce(patch['numero_ticket'], [t.numero_ticket])[1] AS numero_ticket,
    coalesce(patch['etat'], [t.etat])[1] AS etat,
    coalesce(patch['date_debut_ticket']::TIMESTAMP[], [t.date_debut_ticket])[1] AS date_debut_ticket,
    coalesce(patch['date_creation']::TIMESTAMP[], [t.date_creation])[1] AS date_creation,
    coalesce(patch['date_retablissement']::TIMESTAMP[], [t.date_retablissement])[1] AS date_retablissement,
    coalesce(patch['date_cloture']::TIMESTAMP[], [t.date_cloture])[1] AS date_cloture,
    coalesce(patch['description'], [t.description])[1] AS description,
    coalesce(patch['id'], [t.id])[1] AS id,
    coalesce(patch['client'], [t.client])[1] AS client,
    coalesce(patch['site_client'], [t.site_client])[1] AS site_client,
    coalesce(patch['categ'], [t.categ])[1] AS categ,
    coalesce(patch['criticite'], [t.criticite])[1] AS criticite,
    coalesce(patch['week_creation']::INT[], [t.week_creation])[1] AS week_creation,
    coalesce(patch['year_creation']::INT[], [t.year_creation])[1] AS year_creation,
    coalesce(patch['week_cloture']::INT[], [t.week_cloture])[1] AS week_cloture,
    coalesce(patch['year_cloture']::INT[], [t.year_cloture])[1] AS year_cloture,
    coalesce(patch['service'], [t.service])[1] AS service,
    coalesce(patch['detail_service'], [t.detail_service])[1] AS detail_service,
    coalesce(patch['niveau_resolution'], [t.niveau_resolution])[1] AS niveau_resolution,
    coalesce(patch['duree_traitement_mn_oceane']::INT[], [t.duree_traitement_mn_oceane])[1]
        AS duree_traitement_mn_oceane,
    coalesce(patch['duree_traitement_mn_global']::INT[], [t.duree_traitement_mn_global])[1]
        AS duree_traitement_mn_global,
    coalesce(patch['duree_retablissement_mn']::INT[], [t.duree_retablissement_mn])[1]
        AS duree_retablissement_mn,
    coalesce(patch['duree_gel_mn']::INT[], [t.duree_gel_mn])[1] AS duree_gel_mn,
    coalesce(patch['gtr_respectee']::INT[], [t.gtr_respectee])[1] AS gtr_respectee,
    coalesce(patch['cause_retard_gtr'], [t.cause_retard_gtr])[1] AS cause_retard_gtr,
    coalesce(patch['action_resolution'], [t.action_resolution])[1] AS action_resolution,
    coalesce(patch['famille_probleme'], [t.famille_probleme])[1] AS famille_probleme,
    coalesce(patch['detail_probleme'], [t.detail_probleme])[1] AS detail_probleme,
    coalesce(patch['acces_last_mile'], [t.acces_last_mile])[1] AS acces_last_mile,
    coalesce(patch['rsp'], [t.rsp])[1] AS rsp,
    coalesce(patch['site_client_corresp_local_2'], [t.site_client_corresp_local_2])[1]
        AS site_client_corresp_local_2,
    coalesce(patch['dms']::TIMESTAMP[], [t.dms])[1] AS dms,
    coalesce(patch['type_produit'], [t.type_produit])[1] AS type_produit,
    coalesce(patch['type_ticket'], [t.type_ticket])[1] AS type_ticket,
    coalesce(patch['engagement'], [t.engagement])[1] AS engagement,
    coalesce(patch['source_file'], [t.source_file])[1] AS source_file,
    coalesce(patch['ingestion_timestamp']::TIMESTAMP[], [t.ingestion_timestamp])[1] AS ingestion_timestamp
FROM tickets t LEFT JOIN patches ON t.numero_ticket = original
