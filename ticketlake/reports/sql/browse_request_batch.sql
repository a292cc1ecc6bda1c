WITH asked AS (
    SELECT *, coalesce(client, '') AS wanted_client FROM report_requests WHERE screen IN ('browse', 'export')
),
-- A ticket answers to its own client's name and to the empty name, which stands for all clients.
offered AS (
    SELECT numero_ticket, year_cloture, date_cloture, unnest(list_distinct(['', client])) AS wanted_client,
           ['Année', 'T' || quarter(date_cloture), 'S' || (month(date_cloture) + 5) // 6] AS periods
    FROM tickets
)
SELECT selection_id, count(numero_ticket) AS n_rows, min(date_cloture) AS first_closed,
       max(date_cloture) AS last_closed
FROM asked r
LEFT JOIN offered t
    ON t.wanted_client = r.wanted_client
    AND (coalesce(len(annees), 0) = 0 OR list_contains(annees, year_cloture))
    AND (coalesce(len(periodes), 0) = 0 OR date_cloture IS NOT NULL AND list_has_any(periodes, periods))
GROUP BY selection_id
