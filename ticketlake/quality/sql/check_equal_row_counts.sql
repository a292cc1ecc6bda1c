SELECT client, year, count_a, count_b, abs(count_a - count_b) AS diff_count
FROM (SELECT client, year_cloture AS year, count(*) AS count_a FROM tickets GROUP BY ALL)
FULL JOIN (SELECT client, year(date_cloture)::INT AS year, count(*) AS count_b FROM tickets GROUP BY ALL)
    USING (client, year)
WHERE client IS NOT NULL AND year IS NOT NULL
