SELECT activity_id, athlete_id, activity_type, activity_date, distance,
    max(distance) OVER (
        discipline ORDER BY activity_date, activity_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_best,
    distance = max(distance) OVER discipline AS is_current
FROM current_activities
WHERE athlete_id IS NOT NULL AND activity_type IS NOT NULL AND activity_date IS NOT NULL AND distance > 0
WINDOW discipline AS (PARTITION BY athlete_id, activity_type)
QUALIFY previous_best IS NULL OR distance > previous_best
