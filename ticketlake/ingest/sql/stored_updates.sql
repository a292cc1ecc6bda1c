-- The numbered versions in the update feed, with durations as the table stores them.
SELECT * REPLACE (
    try_cast(round_even(duree_traitement_mn_oceane, 0) AS INT) AS duree_traitement_mn_oceane,
    try_cast(round_even(duree_traitement_mn_global, 0) AS INT) AS duree_traitement_mn_global,
    try_cast(round_even(duree_retablissement_mn, 0) AS INT) AS duree_retablissement_mn,
    try_cast(round_even(duree_gel_mn, 0) AS INT) AS duree_gel_mn
)
FROM ticket_updates
WHERE numero_ticket IS NOT NULL
