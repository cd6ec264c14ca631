WITH board AS (
    SELECT club_id, leaderboard_date_start AS week_start, athlete_id,
        coalesce(first(activities ORDER BY sheet_row), 0)::BIGINT AS board_activities,
        coalesce(first(distance ORDER BY sheet_row), 0) AS board_distance
    FROM leaderboard_store_read
    WHERE club_id IS NOT NULL AND leaderboard_date_start IS NOT NULL AND athlete_id IS NOT NULL
    GROUP BY 1, 2, 3
),
logged AS (
    SELECT club_id, date_trunc('week', activity_date)::DATE AS week_start, athlete_id,
        count(*) AS logged_activities, coalesce(sum(distance), 0) AS logged_distance
    FROM (
        SELECT * FROM activities_store_read
        WHERE club_id IS NOT NULL AND activity_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY club_id, activity_id ORDER BY sheet_row) = 1
    )
    WHERE athlete_id IS NOT NULL AND activity_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *,
    CASE
        WHEN logged_activities IS NULL THEN 'board_only'
        WHEN board_activities IS NULL THEN 'activities_only'
        WHEN board_activities = logged_activities AND round(abs(board_distance - logged_distance), 6) <= 100
            THEN 'match'
        ELSE 'differs'
    END AS status
FROM board
FULL JOIN logged USING (club_id, week_start, athlete_id)
