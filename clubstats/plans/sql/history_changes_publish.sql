-- Doubles are compared to six decimals, and so is the distance given here.
WITH old_members AS (SELECT * EXCLUDE (sheet_row) FROM members_store_read),
boards AS (
    SELECT * REPLACE (
        round(moving_time, 6) AS moving_time, round(distance, 6) AS distance,
        round(distance_longest, 6) AS distance_longest, round(average_speed, 6) AS average_speed,
        round(elevation_gain, 6) AS elevation_gain
    )
    FROM (
        SELECT false AS is_new, * EXCLUDE (sheet_row) FROM leaderboard_store_read
        UNION ALL SELECT true, * FROM leaderboard_sync
    )
),
activities AS (
    SELECT * REPLACE (
        round(distance, 6) AS distance, round(max_speed, 6) AS max_speed, round(average_speed, 6) AS average_speed
    )
    FROM (
        SELECT false AS is_new, * EXCLUDE (sheet_row) FROM activities_store_read
        UNION ALL SELECT true, * FROM activities_sync
    )
),
versions AS (
    SELECT 'members' AS dataset, false AS is_new, * FROM old_members
    UNION ALL BY NAME SELECT 'members' AS dataset, true AS is_new, * FROM members_sync
    UNION ALL BY NAME SELECT 'leaderboard' AS dataset, * FROM boards
    UNION ALL BY NAME SELECT 'activities' AS dataset, * FROM activities
),
old_rows AS (SELECT * EXCLUDE (is_new) FROM versions WHERE NOT is_new),
new_rows AS (SELECT * EXCLUDE (is_new) FROM versions WHERE is_new)
SELECT dataset, change_type, club_id, athlete_id, athlete_name, join_date, leaderboard_week, rank, activity_id,
    activity_date, distance, activity_kudos, athlete_location, athlete_team
FROM (
    SELECT 'removed' AS change_type, * FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL
    SELECT 'added', * FROM (FROM new_rows EXCEPT ALL FROM old_rows)
)
