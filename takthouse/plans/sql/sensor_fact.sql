-- The 15-minute statistics by machine and metric id.
-- uses: known_windows
SELECT machine_id, metric_id, window_start, window_end,
       strftime(window_start, '%Y%m%d')::INT AS date_id,
       avg_value, min_value, max_value, sample_count
FROM known_windows
