WITH counted AS (
    SELECT *, leaderboard_date_start AS week_start, coalesce(distance, 0) AS metres
    FROM leaderboard_store_read
    WHERE athlete_id IS NOT NULL AND leaderboard_date_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, week_start ORDER BY metres DESC, sheet_row) = 1
)
SELECT week_start, athlete_location_country_code, min(athlete_location_country) AS athlete_location_country,
    count(*) AS athletes, coalesce(sum(activities), 0)::BIGINT AS activities, sum(metres) AS distance,
    sum(metres) / nullif(sum(sum(metres)) OVER (PARTITION BY week_start), 0) AS distance_share
FROM counted
GROUP BY week_start, athlete_location_country_code
