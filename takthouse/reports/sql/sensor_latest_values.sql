-- The latest value of each series.
-- uses: sensor_points
SELECT machine_code, metric_name, ts AS last_ts, value AS last_reading,
       ts + INTERVAL 5 MINUTE < (SELECT max(ts) FROM sensor_points) AS is_stale
FROM sensor_points
QUALIFY row_number() OVER (PARTITION BY machine_code, metric_name ORDER BY ts DESC, value DESC) = 1
