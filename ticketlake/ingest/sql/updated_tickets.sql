-- The ticket table with each ticket's last closed version from the update feed.
WITH batch AS (
    SELECT * EXCLUDE (arrival) FROM {{stored_updates}} WHERE {{closed_condition}}
    QUALIFY arrival = max(arrival) OVER (PARTITION BY numero_ticket)
)
SELECT * FROM tickets ANTI JOIN batch USING (numero_ticket)
UNION ALL
SELECT * FROM batch
