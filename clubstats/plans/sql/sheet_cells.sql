-- Every cell of the three sheets that isn't blank, with each reading that its text allows.
WITH cells AS (
    SELECT 'activities' AS dataset, * FROM (UNPIVOT stored_activities ON COLUMNS(* EXCLUDE sheet_row))
    UNION ALL
    SELECT 'members', * FROM (UNPIVOT stored_members ON COLUMNS(* EXCLUDE sheet_row))
    UNION ALL
    SELECT 'leaderboard', * FROM (UNPIVOT stored_leaderboard ON COLUMNS(* EXCLUDE sheet_row))
),
trimmed AS (
    SELECT *, regexp_replace(value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS t FROM cells
)
SELECT dataset, sheet_row, name,
    value AS as_text,
    CASE WHEN regexp_full_match(t, '-?\d+(\.\d+)?') THEN try_cast(t AS DOUBLE) END AS as_double,
    CASE WHEN as_double = floor(as_double) THEN try_cast(as_double AS INTEGER) END AS as_int,
    CASE lower(t) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean,
    try_strptime(t, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%-m/%-d/%Y']) AS as_time,
    as_time::DATE AS as_date
FROM trimmed
WHERE t <> ''
