WITH totals AS (
    SELECT athlete_team, date_trunc('week', activity_date)::DATE AS week_start, team_size,
        count(DISTINCT athlete_id) AS active_athletes, count(*) AS activities,
        round(coalesce(sum(distance), 0)) AS distance
    FROM current_activities
    JOIN (SELECT *, count(*) OVER (PARTITION BY athlete_team) AS team_size FROM team_places) USING (athlete_id)
    WHERE activity_date::DATE BETWEEN '2023-06-05' AND '2023-07-30'
    GROUP BY 1, 2, 3
)
SELECT athlete_team, week_start, rank() OVER (PARTITION BY week_start ORDER BY distance DESC) AS standing,
    team_size, active_athletes, activities, distance, distance / team_size AS distance_per_member
FROM totals
