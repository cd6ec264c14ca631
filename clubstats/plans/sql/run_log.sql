SELECT config_id,
    strftime(timezone(time_zone, timezone('UTC', max(captured_at))), '%Y-%m-%d %H:%M:%S') AS last_execution
FROM config_settings
LEFT JOIN (
    SELECT club_id, captured_at FROM raw_member UNION SELECT club_id, captured_at FROM raw_leaderboard
) USING (club_id)
WHERE valid
GROUP BY config_id, time_zone
