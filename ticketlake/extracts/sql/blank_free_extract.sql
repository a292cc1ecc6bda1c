SELECT CASE WHEN COLUMNS('.+')::VARCHAR <> '' THEN COLUMNS('.+') END AS "t_\0"
FROM (SELECT * EXCLUDE (description, source_file, ingestion_timestamp) FROM tickets)
