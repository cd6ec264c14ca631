WITH totals AS (
    SELECT club_id, athlete_id,
        count(DISTINCT leaderboard_week) AS weeks,
        count(DISTINCT leaderboard_week) FILTER (rank = 1) AS weeks_won,
        min(rank) AS best_rank,
        coalesce(sum(activities), 0)::BIGINT AS activities,
        coalesce(sum(moving_time), 0) AS moving_time,
        round(coalesce(sum(distance), 0)) AS distance,
        coalesce(sum(elevation_gain), 0) AS elevation_gain
    FROM leaderboard_build
    WHERE athlete_id IS NOT NULL
    GROUP BY club_id, athlete_id
)
SELECT club_id, athlete_id, rank() OVER (PARTITION BY club_id ORDER BY distance DESC) AS standing,
    * EXCLUDE (club_id, athlete_id),
    max(distance) OVER (PARTITION BY club_id) - distance AS behind_leader
FROM totals
