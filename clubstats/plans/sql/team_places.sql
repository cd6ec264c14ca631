-- The distinct pairs of team and athlete.
WITH spaced AS (SELECT regexp_replace(COLUMNS(*), '[\s\v\x85\pZ]+', ' ', 'g') FROM teams)
SELECT DISTINCT *
FROM (SELECT athlete_team, unnest(string_split(athlete_ids, ', ')) AS athlete_id FROM spaced)
WHERE athlete_id <> ''
