-- The club header on each captured member row.
SELECT DISTINCT capture_id, club_id, captured_at,
    nullif(split_part(club_header, chr(10), 1), '') AS club_name,
    club_activity_type,
    nullif(regexp_replace(
        club_location_text[if(club_location_text ^@ club_activity_type, length(club_activity_type), 0) + 1:],
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    ), '') AS club_location
FROM raw_member
