WITH dimension_rows AS (
    SELECT 'dim_service' AS model, dim_service_id AS dim_id FROM {{dim_service}}
    UNION ALL SELECT 'dim_probleme', dim_probleme_id FROM {{dim_probleme}}
    UNION ALL SELECT 'dim_resolution', dim_resolution_id FROM {{dim_resolution}}
),
fact_keys AS (
    SELECT unnest(['dim_service', 'dim_probleme', 'dim_resolution']) AS model,
           unnest([dim_service_id, dim_probleme_id, dim_resolution_id]) AS dim_id
    FROM {{fct_tickets}}
)
SELECT *, n_tickets * (n_rows - 1) AS extra_rows
FROM (SELECT *, count(*) AS n_rows FROM dimension_rows GROUP BY ALL)
JOIN (SELECT *, count(*) AS n_tickets FROM fact_keys GROUP BY ALL) USING (model, dim_id)
WHERE n_rows > 1
