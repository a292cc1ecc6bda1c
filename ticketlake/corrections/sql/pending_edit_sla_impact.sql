WITH edits AS (SELECT * FROM edit_queue WHERE status = 'PENDING'),
changes AS {{changed_fields}},
unusable AS (
    SELECT id FROM changes
    WHERE field = 'duree_traitement_mn_oceane' AND new_value IS NOT NULL
        AND (NOT regexp_full_match(new_value, '\s*[-+]?\d+\s*') OR try_cast(new_value AS INT) IS NULL)
),
patches AS (
    SELECT numero_ticket,
           arg_max([new_value], id) FILTER (field = 'criticite') AS severity,
           arg_max([new_value], id) FILTER (field = 'famille_probleme') AS family,
           arg_max([new_value], id) FILTER (field = 'duree_traitement_mn_oceane') AS minutes
    FROM changes JOIN {{edited_tickets}} USING (id) ANTI JOIN unusable USING (id)
    GROUP BY numero_ticket
),
edited AS (
    SELECT client, breach AS was, coalesce(severity, [criticite])[1] AS criticite,
           coalesce(family, [famille_probleme])[1] AS famille_probleme,
           coalesce(minutes::INT[], [duree_traitement_mn_oceane])[1] AS duree_traitement_mn_oceane
    FROM {{scoped_tickets}} LEFT JOIN patches USING (numero_ticket)
)
SELECT client, count(*) AS n_tickets, count(*) FILTER (was) AS n_before, count(*) FILTER (becomes) AS n_after,
       count(*) FILTER (was AND NOT becomes) AS n_cleared, count(*) FILTER (becomes AND NOT was) AS n_added
FROM (SELECT *, {{breach_condition}} AS becomes FROM edited)
GROUP BY client
