WITH entries AS (
    SELECT DISTINCT club_id, captured_at, entry_pos,
        timezone('CET', timezone('UTC', captured_at))::DATE AS capture_day,
        trim(regexp_replace(date_text, '[\s\v\x85\pZ]+', ' ', 'g')) AS shown
    FROM raw_feed
)
SELECT club_id, captured_at, entry_pos, capture_day,
    try_strptime(
        shown.replace('Today', strftime(capture_day, '%B %-d, %Y'))
            .replace('Yesterday', strftime(capture_day - 1, '%B %-d, %Y')),
        ['%B %-d, %Y at %-I:%M %p', '%B %-d, %Y']
    ) AS entry_date
FROM entries
