SELECT DISTINCT dim_resolution_id, niveau_resolution, etat, gtr_respectee, cause_retard_gtr, action_resolution,
                acces_last_mile
FROM {{keyed_tickets}}
