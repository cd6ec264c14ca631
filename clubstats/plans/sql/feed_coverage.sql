WITH visits AS (
    SELECT club_id, captured_at,
        count(*) AS entries,
        count(*) - count(entry_date) AS undated,
        arg_max(entry_date, entry_pos) AS last_entry_date,
        lag(captured_at) OVER (PARTITION BY club_id ORDER BY captured_at) AS previous_utc
    FROM feed_entry_dates
    GROUP BY club_id, captured_at
)
SELECT * EXCLUDE (previous_utc),
    coalesce(last_entry_date < '2023-06-05', false) AS reached_window_start,
    timezone('CET', timezone('UTC', previous_utc)) AS previous_visit,
    coalesce(last_entry_date > previous_visit, false) AS possible_gap
FROM visits
