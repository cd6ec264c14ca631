SELECT sheet_row,
    max(as_text) FILTER (name = 'club_id') AS club_id,
    max(as_text) FILTER (name = 'club_name') AS club_name,
    max(as_text) FILTER (name = 'club_activity_type') AS club_activity_type,
    max(as_text) FILTER (name = 'club_location') AS club_location,
    max(as_text) FILTER (name = 'leaderboard_week') AS leaderboard_week,
    max(as_date) FILTER (name = 'leaderboard_date_start') AS leaderboard_date_start,
    max(as_date) FILTER (name = 'leaderboard_date_end') AS leaderboard_date_end,
    max(as_int) FILTER (name = 'rank_text') AS rank,
    max(as_text) FILTER (name = 'athlete_id') AS athlete_id,
    max(as_text) FILTER (name = 'athlete_name') AS athlete_name,
    max(as_int) FILTER (name = 'activities') AS activities,
    max(as_double) FILTER (name = 'moving_time') AS moving_time,
    max(as_double) FILTER (name = 'distance') AS distance,
    max(as_double) FILTER (name = 'distance_longest') AS distance_longest,
    max(as_double) FILTER (name = 'average_speed') AS average_speed,
    max(as_text) FILTER (name = 'pace') AS pace,
    max(as_double) FILTER (name = 'elevation_gain') AS elevation_gain,
    max(as_text) FILTER (name = 'athlete_location') AS athlete_location,
    max(as_text) FILTER (name = 'athlete_location_country_code') AS athlete_location_country_code,
    max(as_text) FILTER (name = 'athlete_location_country') AS athlete_location_country,
    max(as_text) FILTER (name = 'athlete_team') AS athlete_team,
    max(as_text) FILTER (name = 'athlete_picture') AS athlete_picture
FROM (SELECT sheet_row FROM stored_leaderboard)
LEFT JOIN (SELECT * FROM sheet_cells WHERE dataset = 'leaderboard') USING (sheet_row)
GROUP BY sheet_row
