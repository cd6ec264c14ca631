WITH ranks AS (
    SELECT club_id, leaderboard_date_start AS week_start, athlete_id, arg_min(rank, sheet_row) AS rank
    FROM leaderboard_store_read
    WHERE club_id IS NOT NULL AND athlete_id IS NOT NULL AND leaderboard_date_start IS NOT NULL AND rank <> 999
    GROUP BY 1, 2, 3
)
SELECT r.*, p.rank AS previous_rank, p.rank::BIGINT - r.rank AS places_gained,
    CASE
        WHEN places_gained > 0 THEN 'up'
        WHEN places_gained < 0 THEN 'down'
        WHEN places_gained = 0 THEN 'same'
        WHEN r.week_start > min(r.week_start) OVER (PARTITION BY r.club_id, r.athlete_id) THEN 'back'
        ELSE 'new'
    END AS movement
FROM ranks AS r
LEFT JOIN ranks AS p ON p.club_id = r.club_id AND p.athlete_id = r.athlete_id AND p.week_start = r.week_start - 7
