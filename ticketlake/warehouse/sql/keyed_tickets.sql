-- The staged tickets with their five hashed keys.
WITH hashed AS (
    SELECT *, [
        md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN parts], '-'))
        FOR parts IN [
            [numero_ticket],
            [client, site_client],
            [service, type_produit, engagement],
            [famille_probleme, detail_probleme, criticite],
            [niveau_resolution, gtr_respectee::VARCHAR, cause_retard_gtr, action_resolution, acces_last_mile]
        ]
    ] AS hashes
    FROM {{stg_tickets}}
)
SELECT *, hashes[1] AS ticket_id, hashes[2] AS dim_client_id, hashes[3] AS dim_service_id,
       hashes[4] AS dim_probleme_id, hashes[5] AS dim_resolution_id
FROM hashed
