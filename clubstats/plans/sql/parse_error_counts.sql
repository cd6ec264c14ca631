WITH header_fields AS (
    SELECT capture_id,
        unnest(['activity_date', 'athlete_id', 'activity_type', 'activity_kudos']) AS field_name,
        unnest([date_text, athlete_href, title, kudos]) AS shown,
        unnest([activity_date IS NULL, athlete_id IS NULL, activity_type IS NULL, activity_kudos IS NULL]) AS failed
    FROM loaded_pages
    JOIN activity_headers USING (capture_id)
),
present_fields AS (
    SELECT capture_id, field_name, failed FROM header_fields WHERE regexp_matches(shown, '[^\s\v\x85\pZ]')
    UNION ALL
    SELECT capture_id, field_name, number IS NULL FROM shown_stats WHERE field_name NOT IN ('pace', 'carbon_saved')
)
SELECT captured_at::DATE AS capture_date, field_name,
    count(*) AS present, count(*) FILTER (failed) AS unreadable, unreadable / present AS error_share
FROM present_fields
JOIN loaded_pages USING (capture_id)
GROUP BY 1, 2
