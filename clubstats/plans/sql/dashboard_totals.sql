WITH listed AS (
    SELECT l.club_id, a.* EXCLUDE (club_id), date_trunc('week', activity_date)::DATE AS week_start,
        CASE
            WHEN activity_type IN ('Ride', 'E-Bike Ride', 'Mountain Bike Ride', 'E-Mountain Bike Ride') THEN 'Cycling'
            WHEN activity_type IN ('Run', 'Trail Run', 'Walk', 'Hike') THEN 'Run/Walk/Hike'
            WHEN activity_type = 'Race' THEN if(pace IS NULL, 'Cycling', 'Run/Walk/Hike')
            ELSE activity_type
        END AS family,
        unnest(range(8))::INTEGER AS total_level
    FROM current_activities AS a
    JOIN (SELECT DISTINCT club_id, activity_id FROM club_activities WHERE club_id IS NOT NULL) AS l USING (activity_id)
    WHERE activity_date IS NOT NULL
),
once_per_cell AS (
    SELECT DISTINCT total_level,
        if(total_level & 4 = 0, club_id, NULL) AS club_id,
        if(total_level & 2 = 0, family, NULL) AS family,
        if(total_level & 1 = 0, week_start, NULL) AS week_start,
        activity_id, athlete_id, moving_time, distance, elevation_gain
    FROM listed
)
SELECT total_level, club_id, family, week_start, count(*) AS activities, count(DISTINCT athlete_id) AS athletes,
    coalesce(sum(moving_time), 0)::BIGINT AS moving_time, coalesce(sum(distance), 0) AS distance,
    coalesce(sum(elevation_gain), 0) AS elevation_gain
FROM once_per_cell
GROUP BY 1, 2, 3, 4
