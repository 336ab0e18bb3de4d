-- All windows of the feed, with the verdict on their names.
-- uses: sensor_points, metric_catalogue
SELECT machine_code, metric_name, window_start,
       window_start + INTERVAL 15 MINUTE AS window_end,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS sample_count,
       CASE
           WHEN metric_name NOT IN (SELECT metric_name FROM metric_catalogue) THEN 'UNKNOWN_METRIC'
           WHEN machine_code NOT IN (SELECT machine_code FROM machine) THEN 'UNKNOWN_MACHINE'
           ELSE 'OK'
       END AS verdict
FROM sensor_points
GROUP BY machine_code, metric_name, window_start
