WITH owners AS (
    SELECT activity_id, arg_max(athlete_id, capture_id) AS athlete_id FROM activity_headers GROUP BY activity_id
),
efforts AS (SELECT * FROM feed_links JOIN owners USING (activity_id))
SELECT a.athlete_id AS athlete_a, b.athlete_id AS athlete_b,
    count(DISTINCT (a.activity_id, b.activity_id)) AS outings, count(DISTINCT club_id) AS clubs
FROM efforts AS a
JOIN efforts AS b USING (club_id, captured_at, entry_pos)
WHERE a.athlete_id < b.athlete_id
GROUP BY 1, 2
