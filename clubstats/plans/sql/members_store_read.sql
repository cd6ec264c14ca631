SELECT sheet_row,
    max(as_text) FILTER (name = 'club_id') AS club_id,
    max(as_text) FILTER (name = 'club_name') AS club_name,
    max(as_text) FILTER (name = 'club_location') AS club_location,
    max(as_text) FILTER (name = 'club_activity_type') AS club_activity_type,
    max(as_text) FILTER (name = 'athlete_id') AS athlete_id,
    max(as_text) FILTER (name = 'athlete_name') AS athlete_name,
    max(as_text) FILTER (name = 'athlete_location') AS athlete_location,
    max(as_text) FILTER (name = 'athlete_location_country_code') AS athlete_location_country_code,
    max(as_text) FILTER (name = 'athlete_location_country') AS athlete_location_country,
    max(as_date) FILTER (name = 'join_date') AS join_date,
    max(as_text) FILTER (name = 'athlete_team') AS athlete_team,
    max(as_text) FILTER (name = 'athlete_picture') AS athlete_picture
FROM (SELECT sheet_row FROM stored_members)
LEFT JOIN (SELECT * FROM sheet_cells WHERE dataset = 'members') USING (sheet_row)
GROUP BY sheet_row
