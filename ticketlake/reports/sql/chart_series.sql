WITH series AS (
    SELECT client, year, responsibility, list(n ORDER BY month_no) AS data
    FROM {{monthly_by_responsibility}} WHERE month_no <= 6 GROUP BY ALL
)
SELECT client, 'Évolution responsabilités' AS title, {{french_months}}[1:6] AS labels,
       list({'label': responsibility, 'stack': year::VARCHAR, 'data': data}
            ORDER BY year, list_position(['Opérateur', 'Client', 'Autres'], responsibility)) AS datasets
FROM series
GROUP BY client
HAVING sum(list_sum(data)) > 0
