-- Each athlete at each visit as a member row, and whether that visit is the club's latest.
SELECT captured_at,
    captured_at = (SELECT max(captured_at) FROM raw_member AS r WHERE r.club_id = p.club_id) AS is_latest,
    club_id, club_name, club_location, club_activity_type, athlete_id, athlete_name, athlete_location,
    athlete_location_country_code, athlete_location_country,
    timezone('CET', timezone('UTC', captured_at))::DATE AS join_date,
    athlete_team, athlete_picture
FROM member_profiles AS p
JOIN member_headers USING (capture_id, club_id, captured_at)
LEFT JOIN location_countries USING (athlete_location)
LEFT JOIN athlete_teams USING (athlete_id)
WHERE athlete_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY club_id, captured_at, athlete_id ORDER BY capture_id DESC) = 1
