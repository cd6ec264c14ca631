-- The newest delivery of each activity in each club.
SELECT * FROM club_activities
QUALIFY row_number() OVER (PARTITION BY club_id, activity_id ORDER BY capture_id DESC) = 1
