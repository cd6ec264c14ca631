SELECT * EXCLUDE (page_id, club_name, club_activity_type, club_location) FROM typed_board_rows WHERE page_id IS NULL
