SELECT message_offset, lag(message_offset) OVER (ORDER BY message_offset) AS previous_offset,
       message_offset - previous_offset - 1 AS n_missing
FROM ticket_messages
QUALIFY n_missing <> 0
