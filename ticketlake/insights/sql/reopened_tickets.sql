WITH versions AS (
    SELECT *, {{closed_condition}} AS closed,
           row_number() OVER (PARTITION BY numero_ticket ORDER BY arrival DESC NULLS LAST) - 1 AS n_later
    FROM (SELECT * FROM tickets UNION ALL BY NAME SELECT * FROM ticket_updates)
)
SELECT numero_ticket, kept.client, kept.date_cloture, latest.etat AS latest_etat, latest.arrival AS latest_arrival,
       kept.n_later AS n_open_versions
FROM (SELECT * FROM versions WHERE n_later = 0 AND NOT closed) latest
JOIN (SELECT * FROM versions WHERE closed QUALIFY n_later = min(n_later) OVER (PARTITION BY numero_ticket)) kept
    USING (numero_ticket)
