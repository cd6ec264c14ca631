-- Every loaded page as an activity.
SELECT captured_at, capture_id, club_id, activity_date, athlete_id, athlete_name, activity_type, activity_id,
    activity_name, activity_description, activity_location, commute, elapsed_time, moving_time,
    measures.* EXCLUDE (capture_id, average_temperature, carbon_saved),
    activity_device, average_temperature, carbon_saved, activity_kudos
FROM loaded_pages
JOIN activity_headers USING (capture_id, club_id, activity_id)
JOIN activity_durations USING (capture_id)
JOIN activity_measures AS measures USING (capture_id)
