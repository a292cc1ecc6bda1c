-- A full rebuild from the merged tickets, less the fact as it was.
WITH stored AS {{fct_tickets}},
merged AS {{updated_tickets}},
rebuilt AS (WITH tickets AS (SELECT * FROM merged) SELECT * FROM {{fct_tickets}})
SELECT *, if(numero_ticket IN (SELECT numero_ticket FROM stored), 'update', 'insert') AS change
FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM stored)
