WITH logged AS (
    SELECT club_id, monday || ' to ' || (monday + 6) AS leaderboard_week, monday, athlete_id,
        first(athlete_name ORDER BY capture_id DESC) AS athlete_name,
        count(*)::INTEGER AS activities,
        coalesce(sum(moving_time), 0)::DOUBLE AS moving_time,
        coalesce(sum(distance), 0) AS distance,
        max(distance) AS distance_longest,
        avg(average_speed) AS average_speed,
        coalesce(sum(elevation_gain), 0) AS elevation_gain
    FROM board_listings
    WHERE club_id IS NOT NULL AND athlete_id IS NOT NULL AND activity_date::DATE BETWEEN '2023-06-05' AND '2023-07-30'
    GROUP BY club_id, monday, athlete_id
)
SELECT * FROM leaderboard_sync
UNION ALL
SELECT club_id, c.club_name, c.club_activity_type, c.club_location, leaderboard_week, monday, monday + 6, 999,
    athlete_id, logged.athlete_name, activities, moving_time, distance, distance_longest, average_speed, NULL,
    elevation_gain, athlete_location, athlete_location_country_code, athlete_location_country, athlete_team,
    athlete_picture
FROM logged
ANTI JOIN leaderboard_sync USING (club_id, leaderboard_week, athlete_id)
LEFT JOIN club_directory AS c USING (club_id)
LEFT JOIN members_sync USING (club_id, athlete_id)
