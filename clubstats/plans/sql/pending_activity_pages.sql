SELECT club_id, activity_id,
    count(DISTINCT capture_id) AS attempts,
    max(captured_at) AS last_attempt_at,
    first(page_error ORDER BY captured_at DESC, capture_id DESC) AS last_error,
    row_number() OVER (PARTITION BY club_id ORDER BY length(activity_id), activity_id) AS resume_order
FROM feed_activity_ids
ANTI JOIN loaded_pages USING (club_id, activity_id)
LEFT JOIN raw_activity USING (club_id, activity_id)
GROUP BY club_id, activity_id
