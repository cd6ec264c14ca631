SELECT sheet_row,
    max(as_text) FILTER (name = 'club_id') AS club_id,
    max(as_time) FILTER (name = 'activity_date') AS activity_date,
    max(as_text) FILTER (name = 'athlete_id') AS athlete_id,
    max(as_text) FILTER (name = 'athlete_name') AS athlete_name,
    max(as_text) FILTER (name = 'activity_type') AS activity_type,
    max(as_text) FILTER (name = 'activity_id') AS activity_id,
    max(as_text) FILTER (name = 'activity_name') AS activity_name,
    max(as_text) FILTER (name = 'activity_description') AS activity_description,
    max(as_text) FILTER (name = 'activity_location') AS activity_location,
    max(as_boolean) FILTER (name = 'commute') AS commute,
    max(as_int) FILTER (name = 'elapsed_time') AS elapsed_time,
    max(as_int) FILTER (name = 'moving_time') AS moving_time,
    max(as_double) FILTER (name = 'distance') AS distance,
    max(as_double) FILTER (name = 'max_speed') AS max_speed,
    max(as_double) FILTER (name = 'average_speed') AS average_speed,
    max(as_text) FILTER (name = 'pace') AS pace,
    max(as_double) FILTER (name = 'relative_effort') AS relative_effort,
    max(as_double) FILTER (name = 'tough_relative_effort') AS tough_relative_effort,
    max(as_double) FILTER (name = 'historic_relative_effort') AS historic_relative_effort,
    max(as_double) FILTER (name = 'massive_relative_effort') AS massive_relative_effort,
    max(as_double) FILTER (name = 'steps') AS steps,
    max(as_double) FILTER (name = 'elevation_gain') AS elevation_gain,
    max(as_double) FILTER (name = 'max_heart_rate') AS max_heart_rate,
    max(as_double) FILTER (name = 'average_heart_rate') AS average_heart_rate,
    max(as_double) FILTER (name = 'max_cadence') AS max_cadence,
    max(as_double) FILTER (name = 'average_cadence') AS average_cadence,
    max(as_double) FILTER (name = 'max_watts') AS max_watts,
    max(as_double) FILTER (name = 'average_watts') AS average_watts,
    max(as_double) FILTER (name = 'calories') AS calories,
    max(as_text) FILTER (name = 'activity_device') AS activity_device,
    max(as_double) FILTER (name = 'average_temperature') AS average_temperature,
    max(as_text) FILTER (name = 'carbon_saved') AS carbon_saved,
    max(as_int) FILTER (name = 'activity_kudos') AS activity_kudos
FROM (SELECT sheet_row FROM stored_activities)
LEFT JOIN (SELECT * FROM sheet_cells WHERE dataset = 'activities') USING (sheet_row)
GROUP BY sheet_row
