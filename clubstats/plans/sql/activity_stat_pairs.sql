-- Walks the expandable block line by line, as a person would read it.
WITH RECURSIVE blocks AS (
    SELECT capture_id,
        list_filter(
            list_transform(
                string_split(coalesce(COLUMNS('_stats$'), ''), chr(10)),
                lambda line: regexp_replace(line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            ),
            lambda line: line <> ''
        )
    FROM loaded_pages
),
lines AS (
    SELECT capture_id, i, more_stats[i] AS line, more_stats[i + 1] AS next_line,
        regexp_extract(
            more_stats[i],
            '^(Elevation|Steps|Calories|Temperature|Carbon Saved|Elapsed Time|Moving Time'
                || '|Speed|Heart Rate|Cadence|Power)( |$)',
            1
        ) AS label
    FROM (SELECT *, unnest(range(1, len(more_stats) + 1)) AS i FROM blocks)
),
visited AS (
    SELECT * FROM lines WHERE i = 1
    UNION ALL
    SELECT lines.*
    FROM visited
    JOIN lines ON lines.capture_id = visited.capture_id
        AND lines.i = visited.i + if(visited.line = visited.label, 2, 1)
),
labelled AS (
    SELECT capture_id, i, label,
        label IN ('Speed', 'Heart Rate', 'Cadence', 'Power') AS paired,
        regexp_replace(if(line = label, next_line, line[length(label) + 1:]), '^[\s\v\x85\pZ]+', '') AS shown
    FROM visited
    WHERE label <> ''
),
pairs AS (
    SELECT capture_id, 1 AS block, i, inline_stats[i] AS label, inline_stats[i - 1] AS shown
    FROM (SELECT *, unnest(range(2, len(inline_stats) + 1, 2)) AS i FROM blocks)
    UNION ALL
    SELECT capture_id, 2, i, label, shown FROM labelled WHERE NOT paired
    UNION ALL
    SELECT capture_id, 2, i, 'Average ' || label, regexp_replace(shown, ' \d.*', '') FROM labelled WHERE paired
    UNION ALL
    SELECT capture_id, 2, i, 'Max ' || label, regexp_extract(shown, ' \d.*') FROM labelled WHERE paired
)
SELECT capture_id, label AS stat_label, regexp_replace(shown, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stat_value
FROM pairs
WHERE shown <> ''
QUALIFY row_number() OVER (PARTITION BY capture_id, label ORDER BY block DESC, i DESC) = 1
