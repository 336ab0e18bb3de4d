-- The distinct usable readings of the production feed, each with its window and its first arrival.
SELECT machine_code, metric_name, ts, value,
       time_bucket(INTERVAL 15 MINUTE, ts) AS window_start,
       min(coalesce(received_at, ts)) AS arrival
FROM sensor_reading
WHERE measurement = 'station_1' AND machine_code IS NOT NULL AND metric_name IS NOT NULL AND isfinite(value)
GROUP BY ALL
