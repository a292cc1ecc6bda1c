SELECT * FROM (
    SELECT client, 'loaded' AS rule, max(ingestion_timestamp) AS most_recent,
           TIMESTAMP '2025-06-01 12:00:00' AS threshold
    FROM tickets GROUP BY client
    UNION ALL
    SELECT client, 'closed', max(date_cloture::DATE)::TIMESTAMP, (DATE '2025-07-01' - 45)::TIMESTAMP
    FROM tickets GROUP BY client
)
WHERE most_recent < threshold
