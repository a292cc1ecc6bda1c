SELECT ticket_id, numero_ticket, dim_client_id, dim_service_id, dim_probleme_id, dim_resolution_id,
       date_creation::DATE AS dim_date_creation_id, date_debut_ticket::DATE AS date_debut_ticket_id,
       date_cloture::DATE AS date_cloture_id, date_retablissement::DATE AS date_retablissement_id,
       dms::DATE AS date_dms_id, duree_traitement_mn_oceane, duree_traitement_mn_global, duree_retablissement_mn,
       duree_gel_mn, gtr_respectee
FROM {{keyed_tickets}}
