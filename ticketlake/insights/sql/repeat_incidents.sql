WITH marked AS (
    SELECT *, coalesce(date_creation <= lag(date_creation) OVER problem + INTERVAL 30 DAY, false) AS is_repeat
    FROM {{classified_tickets}}
    WHERE incident AND client IS NOT NULL AND site_client IS NOT NULL AND famille_probleme IS NOT NULL
        AND date_creation IS NOT NULL
    WINDOW problem AS (PARTITION BY client, site_client, famille_probleme ORDER BY date_creation, numero_ticket)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_repeat) OVER (
        PARTITION BY client, site_client, famille_probleme ORDER BY date_creation, numero_ticket
    ) AS run
    FROM marked
),
sized AS (SELECT *, count(*) OVER (PARTITION BY client, site_client, famille_probleme, run) AS size FROM numbered)
SELECT client, site_client, famille_probleme, count(*) AS n_incidents, count(*) FILTER (is_repeat) AS n_repeats,
       max(size) AS longest_run, max(date_creation) FILTER (is_repeat) AS last_repeat_at
FROM sized
GROUP BY ALL
HAVING n_repeats > 0
