WITH cells AS (
    SELECT * EXCLUDE (capture_id) REPLACE (activity_date::DATE AS activity_date, upper(commute::VARCHAR) AS commute)
    FROM current_listings
)
SELECT 1 + row_number() OVER (ORDER BY club_id NULLS LAST, activity_date NULLS LAST, activity_id) AS sheet_row,
    coalesce(COLUMNS(*)::VARCHAR, '')
FROM cells
