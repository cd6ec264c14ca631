-- Every week that a club has on record, with each member who had joined by its end.
WITH active_weeks AS (
    SELECT DISTINCT club_id, athlete_id, date_trunc('week', activity_date)::DATE AS week_start
    FROM activities_store_read
    WHERE club_id IS NOT NULL AND activity_date IS NOT NULL
),
calendar AS (
    SELECT club_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM active_weeks
    GROUP BY club_id
)
SELECT c.*, date_trunc('week', m.join_date)::DATE AS cohort_week, a.athlete_id IS NOT NULL AS is_active
FROM calendar AS c
LEFT JOIN first_stored_members AS m
    ON m.club_id = c.club_id AND m.athlete_id IS NOT NULL AND m.join_date <= c.week_start + 6
LEFT JOIN active_weeks AS a ON a.club_id = c.club_id AND a.athlete_id = m.athlete_id AND a.week_start = c.week_start
