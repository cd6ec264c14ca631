WITH sheet_rows AS (
    SELECT 'activities' AS dataset, sheet_row FROM stored_activities
    UNION ALL SELECT 'members', sheet_row FROM stored_members
    UNION ALL SELECT 'leaderboard', sheet_row FROM stored_leaderboard
),
keyed AS (
    SELECT dataset, sheet_row,
        max(as_text) FILTER (name = 'club_id') AS club_id,
        max(as_text) FILTER (name = 'leaderboard_week') AS leaderboard_week,
        max(as_text) FILTER (name = if(dataset = 'activities', 'activity_id', 'athlete_id')) AS record_id,
        list_sort(list([name, as_text])) AS content
    FROM sheet_rows
    LEFT JOIN sheet_cells USING (dataset, sheet_row)
    GROUP BY dataset, sheet_row
)
SELECT dataset, club_id, leaderboard_week, record_id,
    CASE WHEN club_id IS NULL OR record_id IS NULL OR dataset = 'leaderboard' AND leaderboard_week IS NULL
        THEN 'missing_key' ELSE 'repeated_key' END AS problem,
    count(*) AS row_count, count(DISTINCT content) AS versions, min(sheet_row) AS first_row
FROM keyed
GROUP BY 1, 2, 3, 4
HAVING problem = 'missing_key' OR row_count > 1
