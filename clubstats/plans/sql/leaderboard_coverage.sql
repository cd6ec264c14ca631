WITH captures AS (
    SELECT club_id, captured_at, week_offset, rank FROM leaderboard_values
    UNION ALL
    SELECT club_id, captured_at, week_offset, row_no
    FROM page_headers
    JOIN raw_page USING (page_id)
    LEFT JOIN page_table_cells USING (page_id)
    WHERE status IN ('ok', 'empty')
),
last_captures AS (
    SELECT *, timezone('CET', timezone('UTC', captured_at))::DATE AS capture_day,
        date_trunc('week', capture_day)::DATE + 7 * week_offset AS monday
    FROM captures
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY club_id, monday)
),
clubs AS (SELECT club_id FROM raw_leaderboard UNION SELECT club_id FROM page_headers WHERE club_id IS NOT NULL),
weeks AS (SELECT club_id, DATE '2023-06-05' + 7 * unnest(range(8))::INTEGER AS monday FROM clubs)
SELECT club_id, monday AS leaderboard_date_start, max(captured_at) AS last_captured_at,
    CASE
        WHEN max(capture_day) IS NULL THEN 'missing'
        WHEN max(capture_day) > monday + 6 THEN 'final'
        ELSE 'unfinished'
    END AS status,
    coalesce(max(rank) >= 100, false) AS cut_off
FROM weeks
LEFT JOIN last_captures USING (club_id, monday)
GROUP BY club_id, monday
