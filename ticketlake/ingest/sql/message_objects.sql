-- Every message with its payload as JSON, or null unless that is an object.
SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload::JSON, NULL) END AS object
FROM ticket_messages
