WITH titles(report, title) AS (
    VALUES ('monthly_incidents', 'Évolution globale'),
           ('monthly_by_severity', 'Évolution par criticité'),
           ('severity_distribution', 'Distribution Criticité'),
           ('monthly_by_responsibility', 'Évolution responsabilités'),
           ('responsibility_distribution', 'Répartition responsabilités'),
           ('top_services', 'Top 5 Services Impactés'),
           ('top_resolution_levels', 'Niveaux de traitement'),
           ('sla_compliance', 'Taux de respect GTR'),
           ('top_sites', 'Top Sites Récurrents'),
           ('top_problems', 'Top Problèmes Récurrents')
),
points AS (
    SELECT client, report, year::VARCHAR AS stack, n,
           title || CASE report WHEN 'monthly_incidents' THEN ' - ' || client
                                WHEN 'severity_distribution' THEN ' (2023, 2024)' ELSE '' END AS title,
           CASE WHEN year IS NOT NULL THEN coalesce(label, year::VARCHAR)
                WHEN report = 'top_sites' THEN 'Incidents'
                WHEN report = 'top_problems' THEN 'Occurrences' END AS series,
           coalesce({{french_months}}[month_no], label) AS point,
           coalesce(month_no, if(report LIKE '%distribution', 0, -n)) AS place
    FROM {{client_report_pack}} JOIN titles USING (report)
),
series AS (
    SELECT client, report, title, stack, series, list(point ORDER BY place, point) AS labels,
           list(n ORDER BY place, point) AS data
    FROM points
    GROUP BY ALL
)
SELECT client, report, title, labels,
       list({'label': series, 'stack': stack, 'data': data} ORDER BY stack,
            list_position(['Mineur', 'Majeur', 'Bloquant', 'Opérateur', 'Client', 'Autres'], series)) AS datasets
FROM series
GROUP BY ALL
