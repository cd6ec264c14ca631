WITH clubs AS (SELECT * FROM config_settings WHERE valid),
boards AS (
    SELECT *, date_trunc('week', timezone(time_zone, timezone('UTC', captured_at)))::DATE + 7 * week_offset AS monday
    FROM typed_board_rows
    JOIN clubs USING (club_id)
    WHERE page_id IS NULL
),
built AS (
    SELECT config_id, 'members' AS dataset, athlete_id, 0 AS distance FROM members_build JOIN clubs USING (club_id)
    UNION ALL
    SELECT config_id, 'leaderboard', athlete_id, distance
    FROM boards
    WHERE monday >= date_min AND monday + 6 <= date_max
    QUALIFY captured_at = max(captured_at) OVER (PARTITION BY config_id, club_id, monday)
    UNION ALL
    SELECT config_id, 'activities', athlete_id, distance
    FROM typed_pages
    JOIN clubs USING (club_id)
    WHERE activity_date BETWEEN date_min::TIMESTAMP AND date_max::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY config_id, club_id, activity_id ORDER BY captured_at DESC, capture_id DESC
    ) = 1
),
expected AS (
    SELECT DISTINCT config_id, unnest(['members', 'leaderboard'] || if(load_activities, ['activities'], [])) AS dataset
    FROM clubs
)
SELECT config_id, dataset, count(built.dataset) AS row_count, count(DISTINCT athlete_id) AS athletes,
    coalesce(sum(distance), 0) AS distance
FROM expected
LEFT JOIN built USING (config_id, dataset)
GROUP BY config_id, dataset
