WITH club_visits AS (
    SELECT club_id, captured_at, lead(captured_at) OVER (PARTITION BY club_id ORDER BY captured_at) AS next_visit
    FROM raw_member
    GROUP BY club_id, captured_at
),
marked AS (
    SELECT *,
        lag((next_visit, athlete_name, athlete_location, athlete_picture))
            OVER (PARTITION BY club_id, athlete_id ORDER BY captured_at)
            IS DISTINCT FROM (captured_at, athlete_name, athlete_location, athlete_picture) AS starts_period
    FROM member_sightings
    JOIN club_visits USING (club_id, captured_at)
),
numbered AS (
    SELECT *, sum(starts_period::INTEGER) OVER (PARTITION BY club_id, athlete_id ORDER BY captured_at) AS period_no
    FROM marked
)
SELECT club_id, athlete_id, min(captured_at) AS valid_from, last(next_visit ORDER BY captured_at) AS valid_to,
    athlete_name, athlete_location, athlete_picture, count(*) AS visits
FROM numbered
GROUP BY club_id, athlete_id, period_no, athlete_name, athlete_location, athlete_picture
