SELECT client, year_cloture, count_batch, count_table,
       if(count_batch >= count_table, greatest(count_batch - count_table, 1), 0) AS row_count_delta
FROM (SELECT client, year_cloture, count(*) AS count_batch FROM ticket_updates GROUP BY ALL)
FULL JOIN (SELECT client, year_cloture, count(*) AS count_table FROM tickets GROUP BY ALL) USING (client, year_cloture)
WHERE client IS NOT NULL AND year_cloture IS NOT NULL
