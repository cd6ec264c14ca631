WITH activities AS (SELECT * REPLACE (activity_date::DATE AS activity_date) FROM activities_sync)
SELECT 'Members' AS sheet, 1 + row_number() OVER (ORDER BY club_id, athlete_id, cells) AS sheet_row,
    coalesce(club_id, '') AS club_id, coalesce(athlete_id, '') AS athlete_id,
    coalesce(join_date::VARCHAR, '') AS date_text, NULL::VARCHAR AS activity_id, NULL::DOUBLE AS distance,
    len([cell FOR cell IN to_json(cells) ->> '$.*' IF cell <> ''])::INTEGER AS filled_cells
FROM members_sync AS cells
UNION ALL
SELECT 'Leaderboard', 1 + row_number() OVER (ORDER BY club_id, leaderboard_date_start, rank, athlete_id, cells),
    coalesce(club_id, ''), coalesce(athlete_id, ''), coalesce(leaderboard_date_start::VARCHAR, ''), NULL, distance,
    len([cell FOR cell IN to_json(cells) ->> '$.*' IF cell <> ''])::INTEGER
FROM leaderboard_sync AS cells
UNION ALL
SELECT 'Activities', 1 + row_number() OVER (ORDER BY club_id, activity_date, activity_id, cells),
    coalesce(club_id, ''), coalesce(athlete_id, ''), coalesce(activity_date::VARCHAR, ''), coalesce(activity_id, ''),
    distance, len([cell FOR cell IN to_json(cells) ->> '$.*' IF cell <> ''])::INTEGER
FROM activities AS cells
