-- The last value of each section and key in each settings file; null if empty.
WITH lines AS (
    SELECT config_id, generate_subscripts(texts, 1) AS line_no,
        regexp_replace(unnest(texts), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS line
    FROM (SELECT config_id, string_split(config_text, chr(10)) AS texts FROM run_config)
),
placed AS (
    SELECT *,
        last_value(CASE WHEN line LIKE '[%]' THEN line END IGNORE NULLS)
            OVER (PARTITION BY config_id ORDER BY line_no) AS section,
        upper(regexp_replace(split_part(line, '=', 1), '[\s\v\x85\pZ]+$', '')) AS name,
        regexp_replace(line, '^[^=]*=[\s\v\x85\pZ]*', '') AS setting
    FROM lines
)
SELECT config_id, section || name AS name, nullif(arg_max(setting, line_no), '') AS setting
FROM placed
WHERE contains(line, '=') AND line[1] NOT IN ('#', ';')
GROUP BY 1, 2
