SELECT club_id, leaderboard_date_start, rank, athlete_id, activities, moving_time, distance, distance_longest,
    elevation_gain, 'board' AS origin
FROM leaderboard_build
UNION ALL
SELECT club_id, monday, 999, athlete_id, count(*)::INTEGER, coalesce(sum(moving_time), 0)::DOUBLE,
    coalesce(sum(distance), 0), max(distance), coalesce(sum(elevation_gain), 0), 'manual'
FROM board_listings AS a
ANTI JOIN leaderboard_build AS b
    ON a.club_id = b.club_id AND a.athlete_id = b.athlete_id AND a.monday = b.leaderboard_date_start
WHERE club_id IS NOT NULL AND athlete_id IS NOT NULL AND activity_date::DATE BETWEEN '2023-06-05' AND '2023-07-30'
GROUP BY club_id, monday, athlete_id
