WITH by_family AS (
    SELECT * REPLACE (
        CASE
            WHEN activity_type IN ('Ride', 'E-Bike Ride', 'Mountain Bike Ride', 'E-Mountain Bike Ride') THEN 'Cycling'
            WHEN activity_type IN ('Run', 'Trail Run', 'Walk', 'Hike') THEN 'Run/Walk/Hike'
            WHEN activity_type = 'Race' THEN if(pace IS NULL, 'Cycling', 'Run/Walk/Hike')
        END AS activity_type
    )
    FROM (SELECT DISTINCT * EXCLUDE (sheet_row, club_id) FROM activities_store_read)
)
SELECT *,
    dense_rank() OVER (PARTITION BY activity_type ORDER BY activity_date NULLS LAST, activity_id NULLS LAST)
        AS export_order
FROM by_family
WHERE activity_type IS NOT NULL
