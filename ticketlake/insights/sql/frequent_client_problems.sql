SELECT client, famille_probleme, count(*) AS approx_n, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM tickets
WHERE client IS NOT NULL AND famille_probleme IS NOT NULL
GROUP BY client, famille_probleme
QUALIFY approx_n * 200 >= n_total
