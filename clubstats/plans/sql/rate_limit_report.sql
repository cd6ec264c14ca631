WITH fetches AS (
    SELECT *,
        max(captured_at) FILTER (page_error = 'Too Many Requests')
            OVER (PARTITION BY club_id, activity_id) AS refused_at
    FROM (SELECT DISTINCT * FROM raw_activity)
)
SELECT club_id,
    count(*) AS pages,
    count(*) FILTER (page_error = 'Too Many Requests') AS rate_limited,
    count(*) FILTER (page_error <> 'Too Many Requests') AS other_errors,
    count(DISTINCT activity_id) FILTER (refused_at IS NOT NULL) AS refused_activities,
    count(DISTINCT activity_id) FILTER (page_error IS NULL AND captured_at > refused_at) AS recovered_activities,
    max(refused_at) AS last_refusal_at
FROM fetches
GROUP BY club_id
