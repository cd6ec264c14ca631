SELECT NULL::VARCHAR AS club_id, NULL::VARCHAR AS club_name,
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
FROM board_listings
GROUP BY monday, athlete_id, athlete_name
