SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_messages, count(*) - count(object) AS n_malformed,
       count(payload) - count(DISTINCT payload) AS n_resent, count(DISTINCT object ->> 'source_file') AS n_files
FROM {{message_objects}}
GROUP BY ALL
