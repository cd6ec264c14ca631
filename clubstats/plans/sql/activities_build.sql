SELECT * EXCLUDE (captured_at, capture_id)
FROM typed_pages
WHERE activity_date BETWEEN TIMESTAMP '2023-06-05' AND TIMESTAMP '2023-07-30'
QUALIFY row_number() OVER (PARTITION BY club_id, activity_id ORDER BY captured_at DESC, capture_id DESC) = 1
