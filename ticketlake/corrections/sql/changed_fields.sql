-- For the caller's table "edits": the fields that each one changes.
SELECT id, field, old_value, new_value
FROM {{image_fields}}
WHERE in_old AND in_new AND NOT starts_with(field, '__') AND old_value IS DISTINCT FROM new_value
