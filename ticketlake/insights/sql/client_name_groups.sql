WITH RECURSIVE named AS (SELECT client, id FROM tickets WHERE client NOT IN ('', 'Inconnu')),
names AS (SELECT client, count(*) AS n_tickets FROM named GROUP BY client),
lines AS (SELECT DISTINCT * FROM named WHERE id <> ''),
links AS MATERIALIZED (SELECT DISTINCT a.client AS a, b.client AS b FROM lines a JOIN lines b USING (id)),
reached AS (
    SELECT client, client AS other FROM names
    UNION
    SELECT client, b FROM reached JOIN links ON a = other
)
SELECT own.client, own.n_tickets, first(peer.client ORDER BY peer.n_tickets DESC, peer.client) AS main_client,
       count(*) AS group_names, sum(peer.n_tickets)::BIGINT AS group_tickets
FROM names own JOIN reached ON reached.client = own.client JOIN names peer ON peer.client = other
GROUP BY own.client, own.n_tickets
