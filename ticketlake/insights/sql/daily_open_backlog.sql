WITH spans AS (
    SELECT coalesce(service, 'Non renseigné') AS service, date_creation::DATE AS opened, date_cloture::DATE AS closed
    FROM tickets WHERE date_cloture >= date_creation
),
days AS (
    SELECT service, unnest(range(DATE '2020-01-01', DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS date_day
    FROM (SELECT DISTINCT service FROM spans)
),
lives AS (SELECT *, unnest(generate_series(opened, closed, INTERVAL 1 DAY))::DATE AS date_day FROM spans)
SELECT service, date_day, count(*) FILTER (opened = date_day) AS n_opened,
       count(*) FILTER (closed = date_day) AS n_closed, count(*) FILTER (closed > date_day) AS n_open
FROM days LEFT JOIN lives USING (service, date_day)
GROUP BY service, date_day
