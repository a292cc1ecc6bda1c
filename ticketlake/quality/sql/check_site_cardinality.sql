WITH seen AS (SELECT client, count(DISTINCT site_client) AS n FROM tickets GROUP BY client HAVING n > 0),
listed AS (SELECT client, count(*) AS n FROM site_locations GROUP BY client)
SELECT 'tickets' AS side, * FROM (FROM seen EXCEPT FROM listed)
UNION ALL
SELECT 'site_locations', * FROM (FROM listed EXCEPT FROM seen)
