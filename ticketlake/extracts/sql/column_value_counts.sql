SELECT famille_probleme, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, famille_probleme NULLS LAST))::INT AS position
FROM tickets
WHERE criticite = 'Bloquant'
GROUP BY famille_probleme
