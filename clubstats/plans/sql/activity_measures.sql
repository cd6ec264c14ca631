SELECT capture_id,
    max(number) FILTER (field_name = 'distance') AS distance,
    max(number) FILTER (field_name = 'max_speed') AS max_speed,
    max(number) FILTER (field_name = 'average_speed') AS average_speed,
    max(stat_value) FILTER (field_name = 'pace') AS pace,
    max(number) FILTER (field_name = 'relative_effort') AS relative_effort,
    max(number) FILTER (field_name = 'tough_relative_effort') AS tough_relative_effort,
    max(number) FILTER (field_name = 'historic_relative_effort') AS historic_relative_effort,
    max(number) FILTER (field_name = 'massive_relative_effort') AS massive_relative_effort,
    max(number) FILTER (field_name = 'steps') AS steps,
    max(number) FILTER (field_name = 'elevation_gain') AS elevation_gain,
    max(number) FILTER (field_name = 'max_heart_rate') AS max_heart_rate,
    max(number) FILTER (field_name = 'average_heart_rate') AS average_heart_rate,
    max(number) FILTER (field_name = 'max_cadence') AS max_cadence,
    max(number) FILTER (field_name = 'average_cadence') AS average_cadence,
    max(number) FILTER (field_name = 'max_watts') AS max_watts,
    max(number) FILTER (field_name = 'average_watts') AS average_watts,
    max(number) FILTER (field_name = 'calories') AS calories,
    max(number) FILTER (field_name = 'average_temperature') AS average_temperature,
    max(stat_value) FILTER (field_name = 'carbon_saved') AS carbon_saved
FROM loaded_pages
LEFT JOIN shown_stats USING (capture_id)
GROUP BY capture_id
