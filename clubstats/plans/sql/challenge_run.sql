SELECT dataset, club_id, count(*) AS row_count, count(DISTINCT athlete_id) AS athletes,
    coalesce(sum(distance), 0) AS distance
FROM (
    SELECT 'members' AS dataset, club_id, athlete_id, NULL AS distance FROM members_sync
    UNION ALL SELECT 'leaderboard', club_id, athlete_id, distance FROM leaderboard_sync
    UNION ALL SELECT 'activities', club_id, athlete_id, distance FROM activities_sync
)
GROUP BY dataset, club_id
