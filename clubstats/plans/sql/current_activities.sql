-- The newest delivery of each activity, whichever club it came through.
SELECT * FROM club_activities
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY capture_id DESC) = 1
