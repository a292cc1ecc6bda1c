WITH headers AS (
    SELECT source_file, min(row_idx) AS header_row, arg_min(cells, row_idx) AS header
    FROM sheet_rows
    WHERE len([cell FOR cell IN cells IF regexp_matches(lower(cell), 'ticket|etat')]) > 0
    GROUP BY source_file
),
cells AS (SELECT source_file, header_row, unnest(header) AS text, generate_subscripts(header, 1) AS place FROM headers),
named AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, name ORDER BY place) - 1 AS earlier_uses
    FROM (SELECT *, {{stripped_text}} AS name FROM cells)
    WHERE name <> ''
),
layouts AS (
    SELECT source_file, header_row, list(place ORDER BY place) AS places,
           list(if(earlier_uses = 0, name, name || '_' || earlier_uses) ORDER BY place) AS names,
           min(place) FILTER (contains(lower(name), 'ticket')) AS key_place
    FROM named
    GROUP BY ALL
)
SELECT source_file, row_idx, header_row, cells[key_place] AS ticket_ref, names,
       [cells[place] FOR place IN places] AS cell_values
FROM sheet_rows JOIN layouts USING (source_file)
WHERE row_idx > header_row AND cells[key_place] NOT IN ('', '0')
