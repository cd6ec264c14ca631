WITH spans AS (
    SELECT *, epoch_us(activity_date) AS start_us, start_us + elapsed_time::BIGINT * 1000000 AS end_us
    FROM current_activities
    WHERE elapsed_time > 0 AND activity_date <> date_trunc('day', activity_date)
)
SELECT a.activity_id AS first_activity_id, b.activity_id AS second_activity_id, athlete_id,
    (least(a.end_us, b.end_us) - b.start_us) // 1000000 AS overlap_seconds,
    coalesce(a.activity_device = b.activity_device, false) AS same_device
FROM spans AS a
JOIN spans AS b USING (athlete_id)
WHERE (a.start_us, a.activity_id) < (b.start_us, b.activity_id)
    AND least(a.end_us, b.end_us) - b.start_us >= least(a.elapsed_time, b.elapsed_time)::BIGINT * 500000
