WITH batch AS {{closing_reports}}
SELECT * FROM tickets ANTI JOIN batch USING (numero_ticket)
UNION ALL BY NAME
SELECT batch.*, tickets.* EXCLUDE (numero_ticket, etat, date_cloture, year_cloture, criticite, famille_probleme,
                                   action_resolution, duree_traitement_mn_oceane)
FROM batch JOIN tickets ON batch.numero_ticket = tickets.numero_ticket
UNION ALL BY NAME
SELECT *, TIMESTAMP '2025-10-01' AS ingestion_timestamp FROM batch ANTI JOIN tickets USING (numero_ticket)
