-- DuckDB has no HTML decoder, so this knows only the escapes that page templates emit.
WITH decoded AS (
    SELECT DISTINCT *,
        avatar_props.replace('&quot;', '"').replace('&#x27;', '''').replace('&lt;', '<').replace('&gt;', '>')
            .replace('&amp;', '&') AS props
    FROM raw_member
)
SELECT capture_id, club_id, captured_at,
    nullif(regexp_extract(athlete_href, '/athletes/(\d+)', 1), '') AS athlete_id,
    athlete_name,
    nullif(regexp_replace(athlete_location, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS athlete_location,
    CASE WHEN json_type(try_cast(props AS JSON), '$.src') = 'VARCHAR'
        THEN json_extract_string(try_cast(props AS JSON), '$.src') END AS athlete_picture
FROM decoded
