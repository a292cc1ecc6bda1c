WITH batch AS {{message_backfill}}
SELECT * FROM tickets ANTI JOIN batch USING (numero_ticket)
UNION ALL
SELECT * FROM batch
