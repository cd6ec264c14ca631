SELECT club_id, date_trunc('week', activity_date)::DATE AS week_start, athlete_id,
    last(athlete_name ORDER BY capture_id) AS athlete_name,
    rank() OVER (PARTITION BY club_id, week_start ORDER BY round(coalesce(sum(distance), 0)) DESC)::INTEGER AS rank,
    count(*) AS activities,
    round(coalesce(sum(distance), 0)) AS distance,
    coalesce(sum(moving_time), 0)::BIGINT AS moving_time,
    coalesce(sum(elevation_gain), 0) AS elevation_gain
FROM current_listings
WHERE club_id IS NOT NULL AND athlete_id IS NOT NULL AND activity_date IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY rank <= 100
