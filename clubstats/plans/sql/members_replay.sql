SELECT club_id,
    first(club_name ORDER BY captured_at) AS club_name,
    first(club_location ORDER BY captured_at) AS club_location,
    first(club_activity_type ORDER BY captured_at) AS club_activity_type,
    athlete_id,
    first(athlete_name ORDER BY captured_at) AS athlete_name,
    arg_max(athlete_location, captured_at) AS athlete_location,
    arg_max(athlete_location_country_code, captured_at) AS athlete_location_country_code,
    arg_max(athlete_location_country, captured_at) AS athlete_location_country,
    min(join_date) AS join_date,
    max(athlete_team) FILTER (is_latest) AS athlete_team,
    arg_max(athlete_picture, captured_at) AS athlete_picture
FROM member_sightings
GROUP BY club_id, athlete_id
