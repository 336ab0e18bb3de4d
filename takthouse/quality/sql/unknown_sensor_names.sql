-- The metric and machine names in the feed that the warehouse does not know.
-- uses: metric_catalogue
WITH feed AS (
    SELECT * FROM sensor_reading
    WHERE measurement = 'station_1' AND machine_code IS NOT NULL AND metric_name IS NOT NULL
)
SELECT kind, unknown_name, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT time_bucket(INTERVAL 15 MINUTE, ts)) AS interval_count
FROM (
    SELECT 'metric' AS kind, metric_name AS unknown_name, ts FROM feed ANTI JOIN metric_catalogue USING (metric_name)
    UNION ALL
    SELECT 'machine', machine_code, ts FROM feed ANTI JOIN machine USING (machine_code)
)
GROUP BY ALL
