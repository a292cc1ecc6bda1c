SELECT client, 'Top Sites Récurrents' AS title, list(site_client ORDER BY position) AS labels,
       list(n ORDER BY position) AS data
FROM {{top_sites}}
GROUP BY client
