WITH timed AS (SELECT criticite, duree_traitement_mn_oceane AS minutes FROM tickets WHERE minutes IS NOT NULL),
buckets AS (SELECT *, unnest(range(26))::INT AS bucket FROM (SELECT DISTINCT criticite FROM timed)),
edges AS (
    SELECT *, if(bucket > 0, (bucket - 1) * 60, NULL) AS lower_mn, if(bucket < 25, bucket * 60, NULL) AS upper_mn
    FROM buckets
)
SELECT e.*, count(minutes) AS n
FROM edges e
LEFT JOIN timed t ON t.criticite IS NOT DISTINCT FROM e.criticite
    AND coalesce(minutes >= lower_mn, true) AND coalesce(minutes < upper_mn, true)
GROUP BY ALL
