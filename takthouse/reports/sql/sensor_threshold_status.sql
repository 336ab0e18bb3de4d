-- Each window against its metric's normal range and critical threshold.
-- uses: known_windows, metric_catalogue
SELECT machine_code, metric_name, window_start, min_value, max_value,
       CASE
           WHEN max_value >= critical_threshold THEN 'CRITICAL'
           WHEN max_value > normal_max THEN 'HIGH'
           WHEN min_value < normal_min THEN 'LOW'
           ELSE 'NORMAL'
       END AS status
FROM known_windows
JOIN metric_catalogue USING (metric_name)
