SELECT client, 'monthly_incidents' AS report, year, month_no, NULL::VARCHAR AS label, n FROM {{monthly_incidents}}
UNION ALL
SELECT client, 'monthly_by_severity', year, month_no, criticite, n FROM {{monthly_by_severity}}
UNION ALL
SELECT client, 'monthly_by_responsibility', year, month_no, responsibility, n FROM {{monthly_by_responsibility}}
UNION ALL
SELECT client, 'severity_distribution', NULL, NULL, criticite, n FROM {{severity_distribution}}
UNION ALL
SELECT client, 'responsibility_distribution', NULL, NULL, responsibility, n FROM {{responsibility_distribution}}
UNION ALL
SELECT client, 'top_services', NULL, NULL, service, n FROM {{top_services}}
UNION ALL
SELECT client, 'top_resolution_levels', NULL, NULL, niveau_resolution, n FROM {{top_resolution_levels}}
UNION ALL
SELECT client, 'top_sites', NULL, NULL, site_client, n FROM {{top_sites}}
UNION ALL
SELECT client, 'top_problems', NULL, NULL, famille_probleme, n FROM {{top_problems}}
UNION ALL
SELECT client, 'sla_compliance', NULL, NULL, sla_status, n FROM {{sla_compliance}}
UNION ALL
SELECT client, 'sla_breaches', NULL, NULL, numero_ticket, 1 FROM {{sla_breaches}}
