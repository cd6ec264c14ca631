WITH items AS (
    SELECT config_id, generate_subscripts(texts, 1) AS item_no, string_split(unnest(texts), ': ') AS pieces
    FROM (
        SELECT config_id, string_split(setting, '; ') AS texts
        FROM config_values
        WHERE name = '[SOURCE]CLUB_MEMBERS_TEAMS'
    )
),
lists AS (
    SELECT config_id, pieces[1] AS team, arg_max(pieces[2], item_no) AS ids
    FROM items
    WHERE len(pieces) = 2
    GROUP BY 1, 2
),
places AS (
    SELECT config_id, regexp_replace(team, '[\s\v\x85\pZ]+', ' ', 'g') AS team,
        unnest(string_split(regexp_replace(ids, '[\s\v\x85\pZ]+', ' ', 'g'), ', ')) AS athlete_id
    FROM lists
)
SELECT config_id, athlete_id, string_agg(DISTINCT team, ', ' ORDER BY team) AS athlete_team
FROM places
WHERE athlete_id <> ''
GROUP BY config_id, athlete_id
