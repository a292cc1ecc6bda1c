-- A sweep over the moments at which an outage starts or ends.
WITH months AS (
    SELECT client, site_client, date_debut_ticket, date_retablissement,
           unnest(range(date_trunc('month', date_debut_ticket), date_retablissement, INTERVAL 1 MONTH)) AS month
    FROM tickets
    WHERE client IS NOT NULL AND site_client IS NOT NULL AND criticite = 'Bloquant'
        AND date_debut_ticket < date_retablissement
),
moments AS (
    SELECT client, site_client, month, unnest([1, -1]) AS step,
           unnest([greatest(date_debut_ticket, month), least(date_retablissement, month + INTERVAL 1 MONTH)]) AS moment
    FROM months
),
swept AS (
    SELECT *, sum(step) OVER site AS n_active, epoch(lead(moment) OVER site - moment) AS seconds
    FROM moments
    WINDOW site AS (PARTITION BY client, site_client, month ORDER BY moment)
)
SELECT client, site_client, month::DATE AS month_start, count(*) // 2 AS n_outages,
       sum(seconds) FILTER (n_active > 0) / 60 AS down_minutes,
       1 - down_minutes / (1440 * day(last_day(month))) AS availability
FROM swept
GROUP BY client, site_client, month
