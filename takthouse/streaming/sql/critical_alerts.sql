-- One alert per series and window with a point at or above its critical threshold.
-- uses: known_points, metric_catalogue
SELECT machine_code, metric_name, window_start, line_id,
       min(ts) AS first_ts, max(value) AS peak_value, count(*) AS critical_points
FROM known_points
JOIN metric_catalogue USING (metric_name)
WHERE value >= critical_threshold
GROUP BY ALL
