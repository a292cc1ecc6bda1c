-- By brute force: every related pair, and every ticket that a lesser one reaches through them.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.numero_ticket AS a, b.numero_ticket AS b
    FROM tickets a JOIN tickets b USING (client, site_client)
    WHERE client <> '' AND site_client <> '' AND abs(epoch(a.date_creation - b.date_creation)) <= 72 * 3600
    UNION
    SELECT a.numero_ticket, b.numero_ticket
    FROM tickets a JOIN tickets b USING (client, famille_probleme)
    WHERE client <> '' AND famille_probleme <> '' AND abs(epoch(a.date_creation - b.date_creation)) <= 3600
),
reached AS (
    SELECT numero_ticket AS origin, numero_ticket FROM tickets
    UNION
    SELECT origin, b FROM reached JOIN links ON a = numero_ticket WHERE b > origin
)
SELECT numero_ticket, min(origin) AS group_ticket, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY numero_ticket
