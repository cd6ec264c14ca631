WITH elements AS (
    SELECT *,
        regexp_extract(markup, '(?s)<h1 class="mb-sm">.*?</h1>') AS name_element,
        regexp_extract(markup, '(?s)<span class="app-icon-wrapper *">.*?</span>') AS type_element,
        regexp_extract(markup, '(?s)<div class="location">.*?</div>') AS place_element
    FROM page_markup
),
texts AS (
    SELECT page_id, url, markup, board,
        regexp_replace(COLUMNS('_element$'), '<[^>]*>', '', 'g')
            .replace('&nbsp;', chr(160)).replace('&quot;', '"').replace('&#x27;', '''')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&')
            .regexp_replace('^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM elements
)
SELECT page_id,
    nullif(regexp_extract(url, '/clubs/(\d+)', 1), '') AS club_id,
    if(ends_with(url, 'week_offset=-1'), -1, 0) AS week_offset,
    nullif(regexp_replace(name_element, '(?s)[\s\v\x85\pZ]*\n.*', ''), '') AS club_name,
    nullif(type_element, '') AS club_activity_type,
    nullif(regexp_replace(
        place_element[if(place_element ^@ type_element, length(type_element), 0) + 1:], '^[\s\v\x85\pZ]+', ''
    ), '') AS club_location,
    CASE
        WHEN contains(markup, '<pre>Too Many Requests</pre>') THEN 'rate_limited'
        WHEN contains(markup, '<h4 class="empty-results">') THEN 'empty'
        WHEN board <> '' THEN 'ok'
        ELSE 'broken'
    END AS status
FROM texts
