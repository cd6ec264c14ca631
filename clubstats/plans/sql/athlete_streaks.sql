WITH days AS (
    SELECT DISTINCT athlete_id, activity_date::DATE AS active_day
    FROM current_activities
    WHERE athlete_id IS NOT NULL AND activity_date IS NOT NULL
),
starts AS (SELECT * FROM days EXCEPT SELECT athlete_id, active_day + 1 FROM days),
ends AS (SELECT * FROM days EXCEPT SELECT athlete_id, active_day - 1 FROM days),
runs AS (
    SELECT s.athlete_id, s.active_day AS first_day, min(e.active_day) AS last_day, last_day - first_day + 1 AS length
    FROM starts AS s
    JOIN ends AS e ON e.athlete_id = s.athlete_id AND e.active_day >= s.active_day
    GROUP BY 1, 2
)
SELECT athlete_id, sum(length)::BIGINT AS active_days, count(*) AS streaks, max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS streak_start,
    first(last_day ORDER BY length DESC, first_day) AS streak_end
FROM runs
GROUP BY athlete_id
