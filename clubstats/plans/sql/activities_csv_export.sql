SELECT * EXCLUDE (capture_id) REPLACE (
    nullif(club_id, '') AS club_id,
    nullif(athlete_id, '') AS athlete_id,
    nullif(athlete_name, '') AS athlete_name,
    nullif(activity_type, '') AS activity_type,
    nullif(activity_id, '') AS activity_id,
    nullif(activity_name, '') AS activity_name,
    nullif(activity_description, '') AS activity_description,
    nullif(activity_location, '') AS activity_location,
    nullif(pace, '') AS pace,
    nullif(activity_device, '') AS activity_device,
    nullif(carbon_saved, '') AS carbon_saved
)
FROM current_listings
