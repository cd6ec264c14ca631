-- The distinct pairs of club and athlete on the member sheet.
SELECT DISTINCT club_id, athlete_id FROM members_store_read WHERE club_id IS NOT NULL AND athlete_id IS NOT NULL
