WITH lists AS (
    SELECT club_id, captured_at, list_distinct(list(athlete_id)) AS ids FROM member_profiles GROUP BY 1, 2
),
compared AS (
    SELECT *,
        lag(ids, 1, []) OVER visits AS preceding_ids,
        coalesce(flatten(list(ids) OVER (visits ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier_ids
    FROM lists
    WINDOW visits AS (PARTITION BY club_id ORDER BY captured_at)
)
SELECT club_id, captured_at,
    len(ids) AS members,
    len(ids) - len(list_intersect(ids, earlier_ids)) AS joined,
    len(list_intersect(ids, earlier_ids)) - len(list_intersect(ids, preceding_ids)) AS returned,
    len(preceding_ids) - len(list_intersect(ids, preceding_ids)) AS departed
FROM compared
