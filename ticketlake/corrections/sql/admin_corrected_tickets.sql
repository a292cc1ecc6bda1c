WITH applied AS (SELECT request_id AS id, numero_ticket FROM {{edit_submission}} WHERE outcome = 'applied'),
edits AS (SELECT *, request_id AS id FROM edit_requests)
SELECT * FROM {{corrected_tickets}}
