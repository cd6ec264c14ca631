-- Each distinct captured leaderboard row, and each table row of a page (with its page_id), typed.
WITH captured AS (
    SELECT DISTINCT * FROM raw_leaderboard
    UNION ALL BY NAME
    SELECT page_id, club_id, club_name AS club_header, club_activity_type,
        concat(club_activity_type, club_location) AS club_location_text, captured_at, week_offset,
        first(href ORDER BY column_no) FILTER (column_name = 'athlete') AS athlete_href,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'rank') AS rank_text,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'athlete') AS athlete,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'rides') AS rides,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'runs') AS runs,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'activities') AS activities,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'time') AS time_text,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'distance') AS distance,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'longest') AS longest,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'avg_speed') AS avg_speed,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'avg_pace') AS avg_pace,
        first(cell_text ORDER BY column_no) FILTER (column_name = 'elev_gain') AS elev_gain
    FROM page_table_cells
    JOIN page_headers USING (page_id)
    JOIN raw_page USING (page_id)
    GROUP BY page_id, row_no, club_id, club_name, club_activity_type, club_location, captured_at, week_offset
),
cells AS (
    SELECT * EXCLUDE (rank_text, rides, runs, activities, time_text, distance, longest, avg_speed, elev_gain),
        replace(regexp_replace(
            COLUMNS('^(rank_text|rides|runs|activities|time_text|distance|longest|avg_speed|elev_gain)$'),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        ), ',', '')
    FROM captured
)
SELECT page_id, club_id, captured_at, week_offset,
    nullif(split_part(club_header, chr(10), 1), '') AS club_name,
    club_activity_type,
    nullif(regexp_replace(
        club_location_text[if(club_location_text ^@ club_activity_type, length(club_activity_type), 0) + 1:],
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    ), '') AS club_location,
    try_cast(regexp_extract(rank_text, '^\d+$') AS INTEGER) AS rank,
    nullif(regexp_extract(athlete_href, '/athletes/(\d+)', 1), '') AS athlete_id,
    athlete AS athlete_name,
    try_cast(regexp_extract(
        CASE club_activity_type WHEN 'Cycling' THEN rides WHEN 'Running' THEN runs ELSE activities END, '^\d+$'
    ) AS INTEGER) AS activities,
    CASE WHEN regexp_full_match(coalesce(time_text, ''), '--|(\d+[\s\v\x85\pZ]*h)?[\s\v\x85\pZ]*(\d+[\s\v\x85\pZ]*m)?')
        THEN 3600 * coalesce(try_cast(regexp_extract(time_text, '(\d+)\D*h', 1) AS DOUBLE), 0)
            + 60 * coalesce(try_cast(regexp_extract(time_text, '(\d+)\D*m', 1) AS DOUBLE), 0)
    END AS moving_time,
    if(distance = '--', 0, try_cast(regexp_extract(distance, '^(\d+(\.\d+)?)[\s\v\x85\pZ]*km$', 1) AS DOUBLE) * 1000)
        AS distance,
    CASE WHEN club_activity_type = 'Cycling'
        THEN try_cast(regexp_extract(longest, '^(\d+(\.\d+)?)[\s\v\x85\pZ]*km$', 1) AS DOUBLE) * 1000
    END AS distance_longest,
    CASE WHEN club_activity_type = 'Cycling'
        THEN try_cast(regexp_extract(avg_speed, '^(\d+(\.\d+)?)[\s\v\x85\pZ]*km/h$', 1) AS DOUBLE) / 3.6
    END AS average_speed,
    CASE WHEN club_activity_type = 'Running' THEN avg_pace END AS pace,
    if(elev_gain = '--', 0, try_cast(regexp_extract(elev_gain, '^(\d+(\.\d+)?)[\s\v\x85\pZ]*m$', 1) AS DOUBLE))
        AS elevation_gain
FROM cells
