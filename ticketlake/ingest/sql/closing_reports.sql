-- The closing columns of each ticket's last version in the update feed.
SELECT numero_ticket, etat, date_cloture, year_cloture, criticite, famille_probleme, action_resolution,
       duree_traitement_mn_oceane
FROM {{stored_updates}}
QUALIFY arrival = max(arrival) OVER (PARTITION BY numero_ticket)
