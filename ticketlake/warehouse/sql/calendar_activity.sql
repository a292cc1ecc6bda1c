WITH days AS (SELECT unnest(range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS d)
SELECT d AS dim_date_id, d AS date_complete, day(d)::INT AS jour, month(d)::INT AS mois, year(d)::INT AS annee,
       week(d)::INT AS semaine, quarter(d)::INT AS trimestre, dayname(d) AS jour_semaine,
       isodow(d)::INT AS num_jour_semaine, isodow(d) <= 5 AS est_jour_ouvre, strftime(d, '%Y-%m') AS annee_mois,
       count(numero_ticket) AS n_tickets, count(*) FILTER (gtr_respectee = 1) AS n_gtr_met
FROM days LEFT JOIN tickets ON date_creation::DATE = d
GROUP BY d
