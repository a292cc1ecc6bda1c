WITH named AS (
    SELECT *, [upper(strip_accents({{stripped_text}})) FOR text IN periodes] AS periods
    FROM report_requests WHERE screen = 'report'
),
covered AS (
    SELECT *, [m FOR m IN range(1, 13) IF list_has_any(periods, ['T' || (m + 2) // 3, 'S' || (m + 5) // 6])] AS found
    FROM named
),
asked AS (SELECT *, if(len(found) = 0, range(1, 13), found)::INT[] AS months FROM covered)
SELECT r.selection_id,
       CASE WHEN r.client IS NULL OR coalesce(list_count(r.annees), 0) = 0 THEN 'bad_request'
            WHEN count(t.numero_ticket) = 0 THEN 'no_data'
            ELSE 'ok' END AS status,
       r.months,
       count(*) FILTER (list_contains(r.months, t.month_no)) AS n_tickets,
       count(*) FILTER (list_contains(r.months, t.month_no) AND t.incident) AS n_incidents,
       count(*) FILTER (list_contains(r.months, t.month_no) AND t.breach) AS n_breaches
FROM asked r
LEFT JOIN {{classified_tickets}} t ON t.client = r.client AND list_contains(r.annees, t.year_cloture)
GROUP BY r.selection_id, r.client, r.annees, r.months
