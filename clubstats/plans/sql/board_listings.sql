-- The dated current listings whose type counts towards a leaderboard.
SELECT *, date_trunc('week', activity_date)::DATE AS monday
FROM current_listings
WHERE activity_date IS NOT NULL
    AND activity_type IN (
        'Ride', 'E-Bike Ride', 'Mountain Bike Ride', 'E-Mountain Bike Ride', 'Indoor Cycling', 'Virtual Ride',
        'Race', 'Run', 'Trail Run', 'Treadmill workout', 'Walk', 'Hike'
    )
