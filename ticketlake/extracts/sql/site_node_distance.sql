WITH finite AS (
    SELECT client, site_client, if(isfinite(COLUMNS('.*itude')), radians(COLUMNS('.*itude')), NULL) AS "\0"
    FROM site_locations
),
chords AS (
    SELECT *, sin((node_latitude - latitude) / 2) ** 2
              + cos(latitude) * cos(node_latitude) * sin((node_longitude - longitude) / 2) ** 2 AS h
    FROM finite
)
SELECT client, site_client, 2 * 3961 * atan2(sqrt(abs(h)), sqrt(abs(1 - h))) AS distance_mi,
       distance_mi * 1.60934 AS distance_km
FROM chords
