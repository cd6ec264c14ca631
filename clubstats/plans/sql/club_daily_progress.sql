WITH calendar AS (
    SELECT club_id, unnest(generate_series(DATE '2023-06-05', DATE '2023-07-30', INTERVAL 1 DAY))::DATE AS activity_day
    FROM (SELECT DISTINCT club_id FROM club_activities WHERE club_id IS NOT NULL)
),
so_far AS (
    SELECT c.*, athlete_id, distance AS metres, activity_day - activity_date::DATE AS age
    FROM calendar AS c
    LEFT JOIN current_listings AS a
        ON a.club_id = c.club_id AND activity_date::DATE BETWEEN '2023-06-05' AND activity_day
)
SELECT club_id, activity_day,
    count(*) FILTER (age = 0) AS activities,
    count(DISTINCT athlete_id) FILTER (age = 0) AS athletes,
    coalesce(sum(metres) FILTER (age = 0), 0) AS distance,
    coalesce(sum(metres), 0) AS total_distance,
    coalesce(sum(metres) FILTER (age < 7), 0) AS distance_7_days
FROM so_far
GROUP BY club_id, activity_day
