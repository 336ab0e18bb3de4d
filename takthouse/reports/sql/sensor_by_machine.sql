-- The temperature windows of 2024-02-29.
-- uses: known_windows
SELECT machine_code, window_start, window_end, avg_value, min_value, max_value
FROM known_windows
WHERE metric_name = 'temperature_c' AND window_start::DATE = DATE '2024-02-29'
