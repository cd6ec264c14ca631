SELECT club_id, club_name, club_activity_type, club_location,
    count(DISTINCT captured_at) OVER (PARTITION BY club_id) AS visits,
    captured_at AS last_captured_at
FROM member_headers
QUALIFY row_number() OVER (PARTITION BY club_id ORDER BY captured_at DESC, capture_id DESC) = 1
