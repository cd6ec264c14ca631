WITH counted AS (
    SELECT *
    FROM current_listings
    JOIN config_settings USING (club_id)
    WHERE valid AND athlete_id IS NOT NULL
        AND activity_date BETWEEN date_min::TIMESTAMP AND date_max::TIMESTAMP
        AND (activity_types IS NULL OR list_contains(string_split(activity_types, ', '), activity_type))
    QUALIFY row_number() OVER (PARTITION BY config_id, activity_id ORDER BY capture_id DESC) = 1
),
totals AS (
    SELECT config_id, athlete_id, count(*) AS activities, coalesce(sum(moving_time), 0)::BIGINT AS moving_time,
        round(coalesce(sum(distance), 0)) AS distance
    FROM counted
    GROUP BY config_id, athlete_id
)
SELECT config_id, athlete_id, athlete_team, rank() OVER (PARTITION BY config_id ORDER BY distance DESC) AS standing,
    activities, moving_time, distance
FROM totals
LEFT JOIN config_teams USING (config_id, athlete_id)
