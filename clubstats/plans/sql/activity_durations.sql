SELECT capture_id,
    max(number) FILTER (field_name = 'elapsed_time')::INTEGER AS elapsed_time,
    max(number) FILTER (field_name = 'moving_time')::INTEGER AS moving_time
FROM loaded_pages
LEFT JOIN shown_stats USING (capture_id)
GROUP BY capture_id
