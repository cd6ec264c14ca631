WITH pages AS (
    SELECT *,
        string_split(title, ' – ') AS pieces,
        trim(regexp_replace(date_text, '[\s\v\x85\pZ]+', ' ', 'g')) AS shown
    FROM loaded_pages
)
SELECT capture_id, club_id, activity_id,
    nullif(regexp_extract(athlete_href, '/athletes/(\d+)', 1), '') AS athlete_id,
    pieces[1] AS athlete_name,
    pieces[2] AS activity_type,
    CASE WHEN pieces[3] = 'Commute' THEN true END AS commute,
    try_strptime(shown, ['%-I:%M %p on %A, %B %-d, %Y', '%A, %B %-d, %Y']) AS activity_date,
    CASE WHEN regexp_full_match(kudos, '\d+') THEN try_cast(kudos AS INTEGER) END AS activity_kudos
FROM pages
