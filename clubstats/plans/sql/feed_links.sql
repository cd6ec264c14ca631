-- The distinct activities that each feed entry links to.
SELECT DISTINCT club_id, captured_at, entry_pos,
    regexp_extract(string_split(href, '/activities/')[-1], '^(\d+)([?/#]|$)', 1) AS activity_id
FROM (SELECT *, unnest(hrefs) AS href FROM raw_feed)
WHERE contains(href, '/activities/') AND activity_id <> ''
