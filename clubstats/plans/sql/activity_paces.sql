WITH paces AS (
    SELECT activity_id, activity_type, pace,
        regexp_extract(
            pace, '^[\s\v\x85\pZ]*(\d+(?::\d+){0,2})[\s\v\x85\pZ]*/(km|100m)[\s\v\x85\pZ]*$', ['t', 'per']
        ) AS p,
        try_cast(list_reverse(string_split(p['t'], ':')) AS DOUBLE[]) AS clock
    FROM current_activities
    WHERE pace IS NOT NULL
)
SELECT activity_id, activity_type, pace,
    (clock[1] + 60 * coalesce(clock[2], 0) + 3600 * coalesce(clock[3], 0)) * if(p.per = 'km', 1, 10) AS seconds_per_km,
    1000 / nullif(seconds_per_km, 0) AS pace_speed
FROM paces
