-- Every stat that a page shows, under the name of the column that it fills, and its number if readable.
WITH fields (field_name, stat_label, unit) AS (
    VALUES
        ('elapsed_time', 'Elapsed Time', 'clock'), ('elapsed_time', 'Duration', 'clock'),
        ('moving_time', 'Moving Time', 'clock'), ('moving_time', 'Duration', 'clock'),
        ('distance', 'Distance', 'm'), ('elevation_gain', 'Elevation', 'm'),
        ('max_speed', 'Max Speed', 'km/h'), ('average_speed', 'Average Speed', 'km/h'),
        ('max_heart_rate', 'Max Heart Rate', 'bpm'), ('average_heart_rate', 'Average Heart Rate', 'bpm'),
        ('max_cadence', 'Max Cadence', ''), ('average_cadence', 'Average Cadence', ''),
        ('max_watts', 'Max Power', 'W'), ('average_watts', 'Average Power', 'W'),
        ('relative_effort', 'Relative Effort', ''), ('tough_relative_effort', 'Tough Relative Effort', ''),
        ('historic_relative_effort', 'Historic Relative Effort', ''),
        ('massive_relative_effort', 'Massive Relative Effort', ''),
        ('steps', 'Steps', ''), ('calories', 'Calories', ''), ('average_temperature', 'Temperature', 'degrees'),
        ('pace', 'Pace', NULL), ('carbon_saved', 'Carbon Saved', NULL)
),
shown AS (
    SELECT *,
        regexp_extract(replace(stat_value, ',', ''), '(?s)^(\d+(?:\.\d+)?)[\s\v\x85\pZ]*(.*)$', ['n', 'unit']) AS q,
        try_cast(list_reverse(regexp_extract_all(stat_value, '\d+')) AS DOUBLE[]) AS clock
    FROM activity_stat_pairs
    JOIN fields USING (stat_label)
    QUALIFY row_number() OVER (PARTITION BY capture_id, field_name ORDER BY stat_label = 'Duration') = 1
)
SELECT capture_id, field_name, stat_value,
    CASE
        WHEN unit = 'clock' THEN CASE WHEN regexp_full_match(stat_value, '\d+s|\d+:\d+|\d+:\d+:\d+')
            THEN try_cast(clock[1] + 60 * coalesce(clock[2], 0) + 3600 * coalesce(clock[3], 0) AS INTEGER) END
        WHEN unit = 'degrees' THEN try_cast(regexp_extract(stat_value, '^-?\d+') AS DOUBLE)
        WHEN field_name = 'distance' AND q.unit = 'km' THEN try_cast(q.n AS DOUBLE) * 1000
        WHEN q.unit = unit THEN try_cast(q.n AS DOUBLE) / if(unit = 'km/h', 3.6, 1)
    END AS number
FROM shown
