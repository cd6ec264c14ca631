WITH RECURSIVE links AS (
    SELECT unnest([athlete_a, athlete_b]) AS athlete_id, unnest([athlete_b, athlete_a]) AS other
    FROM training_partners
    WHERE outings >= 2
),
reachable AS (
    SELECT * FROM links
    UNION
    SELECT reachable.athlete_id, links.other FROM reachable JOIN links ON links.athlete_id = reachable.other
),
grouped AS (SELECT athlete_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY athlete_id),
walks AS (
    SELECT athlete_id, group_size, 0 AS steps FROM grouped WHERE athlete_id = group_id
    UNION
    SELECT other, group_size, steps + 1 FROM walks JOIN links USING (athlete_id) WHERE steps < group_size
)
SELECT *,
    (SELECT count(*) FROM links WHERE links.athlete_id = grouped.athlete_id) AS partners,
    (SELECT min(steps) FROM walks WHERE walks.athlete_id = grouped.athlete_id) AS hops
FROM grouped
