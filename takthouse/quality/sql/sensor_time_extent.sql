-- The time range, rows and days of each measurement.
SELECT measurement, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS row_count, count(DISTINCT ts::DATE)
    AS day_count
FROM sensor_reading
GROUP BY measurement
