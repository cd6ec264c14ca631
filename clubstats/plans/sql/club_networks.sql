WITH RECURSIVE links AS (
    SELECT DISTINCT a.club_id, b.club_id AS other FROM memberships AS a JOIN memberships AS b USING (athlete_id)
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.club_id, links.other FROM reachable JOIN links ON links.club_id = reachable.other
)
SELECT r.club_id, min(other) AS network_id, count(DISTINCT other) AS network_clubs,
    count(DISTINCT athlete_id) AS network_athletes
FROM reachable AS r
JOIN memberships AS m ON m.club_id = r.other
GROUP BY r.club_id
