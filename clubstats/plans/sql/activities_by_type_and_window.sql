SELECT club_id, activity_id, activity_date, athlete_id, activity_type, moving_time, distance,
    activity_date > TIMESTAMP '2023-07-30' AS after_midnight_bound
FROM current_listings
WHERE activity_type IN ('E-Bike Ride', 'Hike', 'Ride', 'Run', 'Walk')
    AND activity_date::DATE BETWEEN '2023-06-05' AND '2023-07-30'
