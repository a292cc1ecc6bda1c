SELECT year(date_creation)::INT AS annee, quarter(date_creation)::INT AS trimestre, c.categ, service,
       count(*) AS n_tickets, count(*) FILTER (isodow(date_creation) <= 5) AS n_working_day,
       count(*) FILTER (gtr_respectee = 1) AS n_gtr_met, avg(duree_retablissement_mn) AS avg_restore_mn
FROM {{stg_tickets}} JOIN {{dim_client}} c USING (client, site_client)
WHERE date_creation::DATE BETWEEN DATE '2020-01-01' AND DATE '2030-12-30'
GROUP BY ALL
