WITH files AS (
    SELECT source_file, regexp_replace(source_file, '(?i)\.xlsx?$', '') AS text, count(*) AS n_tickets
    FROM tickets WHERE source_file IS NOT NULL GROUP BY ALL
),
labels AS (SELECT *, {{stripped_text}} AS label FROM files),
parts AS (
    SELECT *,
           try_cast(regexp_extract(label, '^(\d{4})[-/](\d\d?)', ['y', 'm']) AS STRUCT(y INT, m INT)) AS year_first,
           try_cast(regexp_extract(label, '^(\d\d?)[-/](\d{4})$', ['m', 'y']) AS STRUCT(m INT, y INT)) AS month_first,
           regexp_replace(strip_accents(lower(label)), '[._-]', ' ', 'g') AS plain,
           ['jan(vier|uary)?', 'fev(r|rier)?|feb(ruary)?', 'mar(s|ch)?', 'a[vp]r(il)?', 'ma[iy]', 'juin|june?',
            'juil(let)?|july?', 'aout?|aug(ust)?', 'sep(t|tembre|tember)?', 'oct(obre|ober)?',
            'nov(embre|ember)?', 'dec(embre|ember)?'] AS spellings
    FROM labels
),
worded AS (
    SELECT *,
           flatten([[m FOR m IN range(1, 13) IF regexp_full_match(word, spellings[m])]
                    FOR word IN regexp_split_to_array(plain, '[\s\pZ]+')])[1] AS named_month,
           coalesce(try_cast(regexp_extract(plain, '\b\d{2,4}\b') AS INT), 0) AS named_year
    FROM parts
),
keyed AS (
    SELECT *,
           CASE WHEN year_first.m BETWEEN 1 AND 12 THEN year_first.y * 100 + year_first.m
                WHEN month_first.m BETWEEN 1 AND 12 THEN month_first.y * 100 + month_first.m
                WHEN named_year = 0 THEN 210000 + named_month
                WHEN named_year < 100 THEN (2000 + named_year) * 100 + named_month
                ELSE named_year * 100 + named_month END::INT AS month_key
    FROM worded
)
SELECT source_file, month_key, row_number() OVER (ORDER BY month_key NULLS LAST, source_file) AS position, n_tickets
FROM keyed
