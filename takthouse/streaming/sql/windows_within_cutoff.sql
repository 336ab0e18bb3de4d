-- The windows of the points that arrived less than thirty minutes after their window's end.
-- uses: known_points
SELECT machine_code, metric_name, window_start,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS sample_count
FROM known_points
WHERE arrival < window_start + INTERVAL 45 MINUTE
GROUP BY ALL
