WITH bare AS (
    SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS rest,
           replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', '') AS from_host
    FROM pages
)
SELECT page_id, string_split(string_split(from_host, '/')[1], '?')[1] AS host,
       CASE WHEN contains(rest, '/') THEN string_split(rest[strpos(rest, '/') + 1:], '?')[1]
            WHEN contains(rest, '?') THEN ''
            ELSE rest END AS path,
       nullif(string_split(string_split(url, 'utm_source=')[2], '&')[1], '') AS utm_source
FROM bare
