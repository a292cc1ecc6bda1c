SELECT client,
       count(*) FILTER (criticite = 'Mineur') AS n_mineur,
       count(*) FILTER (criticite = 'Majeur') AS n_majeur,
       count(*) FILTER (criticite = 'Bloquant') AS n_bloquant,
       count(*) FILTER (criticite = 'Sans impact') AS n_sans_impact,
       count(*) FILTER (duree_traitement_mn_oceane > 240) AS over_240_mn,
       count(*) FILTER (duree_traitement_mn_oceane > 480) AS over_480_mn,
       count(DISTINCT site_client) FILTER (criticite = 'Majeur') AS sites_majeur,
       count(DISTINCT site_client) FILTER (criticite = 'Bloquant') AS sites_bloquant
FROM tickets
GROUP BY client
