WITH batch AS {{closing_reports}}
SELECT * FROM tickets ANTI JOIN batch USING (numero_ticket)
UNION ALL BY NAME
SELECT *, TIMESTAMP '2025-10-01' AS ingestion_timestamp FROM batch
