WITH batch AS (
    SELECT * FROM activities_build SEMI JOIN feed_activity_ids USING (club_id, activity_id)
)
SELECT * FROM batch
UNION ALL
SELECT * EXCLUDE (sheet_row) FROM activities_store_read ANTI JOIN batch USING (club_id, activity_id)
