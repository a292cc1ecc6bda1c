SELECT client, service, count(*) AS n_tickets,
       (coalesce(sum(duree_traitement_mn_oceane), 0) + coalesce(sum(duree_gel_mn), 0))::BIGINT AS gross_mn,
       (coalesce(sum(duree_traitement_mn_global), 0) - coalesce(sum(duree_gel_mn), 0))::BIGINT AS net_mn,
       sum(duree_gel_mn)::DOUBLE / nullif(sum(duree_traitement_mn_global), 0) AS paused_share
FROM tickets
GROUP BY client, service
