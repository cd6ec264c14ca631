WITH speeds AS (
    SELECT activity_id, athlete_id, activity_type, distance / moving_time AS speed,
        median(speed) OVER (PARTITION BY activity_type) AS median_speed
    FROM current_activities
    WHERE activity_type IS NOT NULL AND distance > 0 AND moving_time > 0
)
SELECT *,
    (speed - median_speed) / nullif(1.4826 * median(abs(speed - median_speed)) OVER (PARTITION BY activity_type), 0)
        AS score
FROM speeds
QUALIFY score > 3.5
