SELECT numero_ticket, column_name, if(value IS NULL, 'null', 'empty') AS problem
FROM tickets UNPIVOT INCLUDE NULLS (value FOR column_name IN (client, site_client, service, criticite, description))
WHERE value IS NULL OR trim(value, ' ') = ''
