WITH winners AS (
    SELECT *, date_trunc('week', activity_date)::DATE AS monday
    FROM typed_pages
    JOIN config_settings USING (club_id)
    WHERE valid AND load_activities AND activity_date BETWEEN date_min::TIMESTAMP AND date_max::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY config_id, club_id, activity_id ORDER BY captured_at DESC, capture_id DESC
    ) = 1
)
SELECT config_id, NULL::VARCHAR AS club_id, NULL::VARCHAR AS club_name,
    NULL::VARCHAR AS club_activity_type, NULL::VARCHAR AS club_location,
    monday || ' to ' || (monday + 6) AS leaderboard_week,
    monday AS leaderboard_date_start,
    monday + 6 AS leaderboard_date_end,
    999 AS rank, athlete_id, athlete_name,
    count(DISTINCT activity_id)::INTEGER AS activities,
    coalesce(sum(moving_time), 0)::DOUBLE AS moving_time,
    coalesce(sum(distance), 0) AS distance,
    max(distance) AS distance_longest,
    avg(average_speed) AS average_speed,
    coalesce(sum(elevation_gain), 0) AS elevation_gain
FROM winners
WHERE activity_types IS NULL OR list_contains(string_split(activity_types, ', '), activity_type)
GROUP BY config_id, monday, athlete_id, athlete_name
