SELECT athlete_id, string_agg(athlete_team, ', ' ORDER BY athlete_team) AS athlete_team, count(*) AS team_count
FROM team_places
GROUP BY athlete_id
