-- For the caller's table "edits": one row per key of either image, with its value and presence in each.
WITH images AS (
    SELECT id, side, CASE WHEN json_valid(image) THEN if(json_type(image) = 'OBJECT', image::JSON, NULL) END AS object
    FROM (SELECT id, unnest(['old', 'new']) AS side, unnest([old_row, new_row]) AS image FROM edits)
),
entries AS (
    SELECT id, side, unnest(json_keys(object)) AS field, unnest(json_extract_string(object, '$.*')) AS value FROM images
)
SELECT id, field, bool_or(side = 'old') AS in_old, bool_or(side = 'new') AS in_new,
       any_value(value) FILTER (side = 'old') AS old_value, any_value(value) FILTER (side = 'new') AS new_value
FROM entries
GROUP BY id, field
