-- The topmost stored row of each member.
SELECT * FROM members_store_read
QUALIFY row_number() OVER (PARTITION BY club_id, athlete_id ORDER BY sheet_row) = 1
