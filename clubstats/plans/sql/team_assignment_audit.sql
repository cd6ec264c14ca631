SELECT *, if(regexp_full_match(athlete_id, '\d+'), 'not_a_member', 'malformed_id') AS problem
FROM team_places
ANTI JOIN members_build USING (athlete_id)
UNION
SELECT NULL, athlete_id, 'no_team' FROM members_build WHERE athlete_team IS NULL
