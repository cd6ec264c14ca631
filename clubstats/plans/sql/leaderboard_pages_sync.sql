WITH merged AS (
    SELECT * FROM leaderboard_from_pages
    UNION ALL
    SELECT * EXCLUDE (
        sheet_row, athlete_location, athlete_location_country_code, athlete_location_country, athlete_team,
        athlete_picture
    )
    FROM leaderboard_store_read
    ANTI JOIN leaderboard_from_pages USING (club_id, leaderboard_week)
)
SELECT b.*, athlete_location, athlete_location_country_code, athlete_location_country, athlete_team, athlete_picture
FROM merged AS b
LEFT JOIN members_sync AS m
    ON m.club_id IS NOT DISTINCT FROM b.club_id AND m.athlete_id IS NOT DISTINCT FROM b.athlete_id
