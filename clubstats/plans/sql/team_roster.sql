SELECT athlete_team,
    row_number() OVER (PARTITION BY athlete_team ORDER BY athlete_name NULLS LAST, athlete_id) AS roster_pos,
    athlete_name, athlete_id
FROM (
    SELECT unnest(string_split(athlete_team, ', ')) AS athlete_team, athlete_name, athlete_id
    FROM (SELECT DISTINCT athlete_team, athlete_name, athlete_id FROM members_build)
)
