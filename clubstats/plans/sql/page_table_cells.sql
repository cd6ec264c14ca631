WITH boards AS (
    SELECT page_id,
        regexp_extract_all(board, '(?s)<th\b[^>]*>(.*?)</th>', 1) AS headings,
        list_filter(regexp_extract_all(board, '(?s)<tr\b.*?</tr>'), lambda tr: contains(tr, '<td')) AS trs
    FROM page_markup
    JOIN page_headers USING (page_id)
    WHERE status = 'ok'
),
lines AS (
    SELECT page_id, headings, generate_subscripts(trs, 1)::INTEGER AS row_no,
        regexp_extract_all(unnest(trs), '(?s)<td\b.*?</td>') AS tds
    FROM boards
),
cells AS (
    SELECT page_id, headings, row_no, generate_subscripts(tds, 1)::INTEGER AS column_no,
        regexp_replace(unnest(tds), '<[^>]*>', '', 'g') AS cell_text,
        regexp_extract(unnest(tds), '<a [^>]*href=["'']([^"'']*)', 1) AS href
    FROM lines
),
decoded AS (
    SELECT page_id, headings, row_no, column_no,
        concat(COLUMNS(['cell_text', 'href']))
            .replace('&nbsp;', chr(160)).replace('&quot;', '"').replace('&#x27;', '''')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
    FROM cells
)
SELECT page_id, row_no, column_no,
    trim(regexp_replace(lower(headings[column_no]), '[^a-z0-9]+', '_', 'g'), '_') AS column_name,
    nullif(trim(regexp_replace(cell_text, '[\s\v\x85\pZ]+', ' ', 'g')), '') AS cell_text,
    nullif(href, '') AS href
FROM decoded
