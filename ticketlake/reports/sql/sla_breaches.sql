SELECT client, numero_ticket, coalesce(description, 'Aucune description') AS description, site_client,
       duree_traitement_mn_oceane, '' AS remarque
FROM {{scoped_tickets}}
WHERE breach
