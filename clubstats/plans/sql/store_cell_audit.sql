WITH readable AS (
    SELECT 'activities' AS dataset, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM activities_store_read) ON COLUMNS(* EXCLUDE sheet_row))
    UNION ALL
    SELECT 'members', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM members_store_read) ON COLUMNS(* EXCLUDE sheet_row))
    UNION ALL
    SELECT 'leaderboard', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM leaderboard_store_read) ON COLUMNS(* EXCLUDE sheet_row))
)
SELECT dataset, sheet_row, name AS column_name, as_text AS cell_text
FROM sheet_cells AS c
ANTI JOIN readable AS r
    ON (r.dataset, r.sheet_row::BIGINT, r.name) = (c.dataset, c.sheet_row, replace(c.name, 'rank_text', 'rank'))
