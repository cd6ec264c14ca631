SELECT club_id, activity_id,
    row_number() OVER (PARTITION BY club_id ORDER BY length(activity_id), activity_id) AS fetch_order
FROM feed_links
JOIN feed_entry_dates USING (club_id, captured_at, entry_pos)
WHERE entry_date >= '2023-06-05' AND entry_date < '2023-07-31'
GROUP BY club_id, activity_id
