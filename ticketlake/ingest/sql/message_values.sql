-- The value that each message gives each ticket column that it mentions.
SELECT message_offset, c.*, value
FROM {{message_fields}} f JOIN {{ticket_columns}} c USING (column_name)
QUALIFY f.place = max(f.place) OVER (PARTITION BY message_offset, column_name)
