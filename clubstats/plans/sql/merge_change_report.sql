WITH held AS (
    SELECT *, count(*) OVER same_key AS copies
    FROM activities_store_read
    WINDOW same_key AS (PARTITION BY club_id, activity_id)
    QUALIFY sheet_row = min(sheet_row) OVER same_key
),
classes AS (
    SELECT coalesce(h.club_id, b.club_id) AS club_id, copies,
        CASE
            WHEN h.sheet_row IS NULL THEN 'inserted'
            WHEN b.capture_id IS NULL THEN 'kept'
            WHEN (h.activity_name, h.activity_type, h.activity_date::DATE, h.moving_time, h.activity_kudos,
                    round(h.distance))
                IS NOT DISTINCT FROM
                (b.activity_name, b.activity_type, b.activity_date::DATE, b.moving_time, b.activity_kudos,
                    round(b.distance))
                THEN 'unchanged'
            ELSE 'updated'
        END AS class
    FROM held AS h
    FULL JOIN current_listings AS b ON b.club_id IS NOT DISTINCT FROM h.club_id AND b.activity_id = h.activity_id
)
SELECT club_id,
    count(*) FILTER (class = 'inserted') AS inserted,
    count(*) FILTER (class = 'updated') AS updated,
    count(*) FILTER (class = 'unchanged') AS unchanged,
    count(*) FILTER (class = 'kept') AS kept,
    coalesce(sum(copies - 1) FILTER (class <> 'kept'), 0)::BIGINT AS repeats_removed,
    (SELECT count(*) FROM activities_merge AS m WHERE m.club_id IS NOT DISTINCT FROM classes.club_id) AS rows_after
FROM classes
GROUP BY club_id
