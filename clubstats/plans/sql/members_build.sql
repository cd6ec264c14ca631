SELECT * EXCLUDE (captured_at, is_latest) FROM member_sightings WHERE is_latest
