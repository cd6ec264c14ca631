WITH sized AS (SELECT *, count(*) OVER (PARTITION BY club_id) AS members FROM memberships)
SELECT a.club_id AS club_a, b.club_id AS club_b, count(*) AS shared_members,
    a.members AS members_a, b.members AS members_b,
    count(*) / (a.members + b.members - count(*)) AS overlap
FROM sized AS a
JOIN sized AS b ON a.athlete_id = b.athlete_id AND a.club_id < b.club_id
GROUP BY a.club_id, b.club_id, a.members, b.members
