SELECT * EXCLUDE (capture_id) FROM current_listings
UNION ALL
SELECT * EXCLUDE (sheet_row)
FROM activities_store_read AS h
ANTI JOIN current_listings AS b ON b.club_id IS NOT DISTINCT FROM h.club_id AND b.activity_id = h.activity_id
