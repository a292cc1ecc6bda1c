WITH versions AS (
    SELECT *, {{breach_condition}} AS breach
    FROM (SELECT * FROM tickets UNION ALL BY NAME SELECT * FROM {{stored_updates}} WHERE {{closed_condition}})
)
SELECT arrival, numero_ticket, client, if(breach, 'raised', 'cleared') AS alert, duree_traitement_mn_oceane
FROM versions
QUALIFY arrival IS NOT NULL
    AND breach <> lag(breach, 1, false) OVER (PARTITION BY numero_ticket ORDER BY arrival NULLS FIRST)
