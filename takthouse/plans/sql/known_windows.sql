-- The 15-minute statistics of each known series.
-- uses: known_points
SELECT machine_code, metric_name, machine_id, line_id, metric_id, window_start,
       window_start + INTERVAL 15 MINUTE AS window_end,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS sample_count
FROM known_points
GROUP BY ALL
