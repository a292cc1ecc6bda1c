SELECT client, column_name, count(*) AS n_rows, count(value) AS n_filled, count(value) / count(*) AS filled_share
FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (site_client, famille_probleme, date_cloture, cause_retard_gtr))
GROUP BY client, column_name
HAVING 100 * n_filled NOT BETWEEN
    n_rows * CASE column_name WHEN 'date_cloture' THEN 99 WHEN 'cause_retard_gtr' THEN 10 ELSE 95 END
    AND n_rows * if(column_name = 'cause_retard_gtr', 50, 100)
