-- uses: html_entities
WITH chosen AS (
    SELECT page_id, regexp_extract_all(html, '(?is)<table[\s>].*?</table>') AS candidates,
           coalesce([t FOR t IN candidates IF regexp_matches(t, '^[^>]*\s(?i:id)=["'']?main-table["''\s>]')][1],
                    candidates[1]) AS markup
    FROM calendar_pages
),
fragments AS (
    SELECT page_id, 0 AS row_no,
           regexp_extract_all(regexp_extract(markup, '(?is)<thead.*?</thead>'),
                              '(?is)<th\b[^>]*>(.*?)</th>', 1) AS cells
    FROM chosen
    UNION ALL
    SELECT page_id, place - 1, regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1)
    FROM chosen, unnest(regexp_extract_all(markup, '(?is)<tr\b.*?</tr>')) WITH ORDINALITY AS r(tr, place)
    WHERE place > 1
),
texts AS (
    SELECT page_id, row_no,
           [array_to_string([regexp_replace(
                array_to_string([coalesce(characters[x], x) FOR x IN regexp_extract_all(piece, '&#?\w+;|[^&]+|&')], ''),
                '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') FOR piece IN regexp_split_to_array(cell, '<[^>]*>')], '')
            FOR cell IN cells] AS cells
    FROM (SELECT *, (SELECT characters FROM html_entities) AS characters FROM fragments)
)
SELECT r.page_id, r.row_no::INT AS row_no, (place - 1)::INT AS col_no,
       if(len(r.cells) = len(h.cells), h.cells[place], 'col_' || (place - 1)) AS column_name,
       coalesce(cell, '') AS cell_text,
       len(r.cells) <> len(h.cells) AS ragged
FROM texts r
JOIN texts h ON h.page_id = r.page_id AND h.row_no = 0, unnest(r.cells) WITH ORDINALITY AS c(cell, place)
WHERE r.row_no > 0
