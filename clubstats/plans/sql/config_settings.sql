WITH texts AS (
    SELECT config_id,
        max(setting) FILTER (name = '[SOURCE]CLUB_IDS') AS clubs,
        max(setting) FILTER (name = '[GENERAL]DATE_MIN') AS date_min,
        max(setting) FILTER (name = '[GENERAL]DATE_MAX') AS date_max,
        max(setting) FILTER (name = '[GENERAL]TIMEZONE') AS time_zone,
        max(setting) FILTER (name = '[GENERAL]ACTIVITIES_TYPE') AS activity_types,
        coalesce(lower(max(setting) FILTER (name = '[GENERAL]LOAD_CLUB_ACTIVITIES')), 'off') AS switch
    FROM run_config
    LEFT JOIN config_values USING (config_id)
    GROUP BY config_id
),
clubs AS (
    SELECT DISTINCT * FROM (SELECT config_id, unnest(string_split(clubs, ', ')) AS club_id FROM texts)
    WHERE club_id <> ''
),
typed AS (
    SELECT config_id, club_id,
        try_cast(regexp_extract(date_min, '^\d{4}-\d\d-\d\d$') AS DATE) AS date_min,
        try_cast(regexp_extract(date_max, '^\d{4}-\d\d-\d\d$') AS DATE) AS date_max,
        coalesce(time_zone, 'UTC') AS time_zone,
        activity_types,
        CASE WHEN switch IN ('1', 'yes', 'true', 'on') THEN true
            WHEN switch IN ('0', 'no', 'false', 'off') THEN false END AS load_activities
    FROM texts
    LEFT JOIN clubs USING (config_id)
)
SELECT *,
    club_id IS NOT NULL AND load_activities IS NOT NULL AND coalesce(date_min <= date_max, false)
        AND time_zone IN (SELECT name FROM pg_timezone_names()) AS valid
FROM typed
