SELECT source_file, column_name, if(count(value) = 0, 'no_value', 'constant') AS problem, count(*) AS n_rows
FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (criticite, niveau_resolution, gtr_respectee, famille_probleme))
GROUP BY source_file, column_name
HAVING count(DISTINCT value) <= 1
