WITH dated AS (
    SELECT *, date_trunc('week', timezone('CET', timezone('UTC', captured_at)))::DATE + 7 * week_offset AS monday
    FROM typed_board_rows
    WHERE page_id IS NULL
)
SELECT club_id, club_name, club_activity_type, club_location,
    monday || ' to ' || (monday + 6) AS leaderboard_week,
    monday AS leaderboard_date_start,
    monday + 6 AS leaderboard_date_end,
    rank, athlete_id, athlete_name, activities, moving_time, distance, distance_longest, average_speed, pace,
    elevation_gain
FROM dated
WHERE monday >= '2023-06-05' AND monday + 6 <= '2023-07-30'
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY club_id, monday)
