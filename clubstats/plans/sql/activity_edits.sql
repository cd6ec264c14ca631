WITH pages AS (
    SELECT * REPLACE (round(distance) AS distance),
        lag(capture_id) OVER (PARTITION BY club_id, activity_id ORDER BY captured_at, capture_id) AS previous_id
    FROM typed_pages
)
SELECT new.capture_id, old.capture_id AS previous_capture_id, new.club_id, new.activity_id,
    concat_ws(
        ',',
        CASE WHEN new.activity_date IS DISTINCT FROM old.activity_date THEN 'activity_date' END,
        CASE WHEN new.activity_name IS DISTINCT FROM old.activity_name THEN 'activity_name' END,
        CASE WHEN new.activity_type IS DISTINCT FROM old.activity_type THEN 'activity_type' END,
        CASE WHEN new.distance IS DISTINCT FROM old.distance THEN 'distance' END,
        CASE WHEN new.moving_time IS DISTINCT FROM old.moving_time THEN 'moving_time' END
    ) AS changed_fields,
    new.distance - old.distance AS distance_change
FROM pages AS new
JOIN pages AS old ON old.capture_id = new.previous_id
WHERE changed_fields <> ''
