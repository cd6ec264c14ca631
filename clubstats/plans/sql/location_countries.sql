SELECT m.athlete_location, g.athlete_location AS matched_location,
    g.athlete_location_country_code, g.athlete_location_country
FROM (SELECT DISTINCT athlete_location FROM member_profiles WHERE athlete_location IS NOT NULL) AS m
LEFT JOIN gazetteer AS g
    ON lower(trim(regexp_replace(m.athlete_location, '[\s\v\x85\pZ]+', ' ', 'g')))
        = lower(trim(regexp_replace(g.athlete_location, '[\s\v\x85\pZ]+', ' ', 'g')))
QUALIFY row_number() OVER (
    PARTITION BY m.athlete_location ORDER BY g.athlete_location <> m.athlete_location, g.athlete_location
) = 1
