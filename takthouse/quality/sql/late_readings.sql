-- Per machine and day, the points that arrived after their window's end.
-- uses: known_points
SELECT machine_code,
       ts::DATE AS reading_date,
       count(*) AS point_count,
       count(*) FILTER (late) AS late_points,
       count(DISTINCT (metric_name, window_start)) FILTER (late) AS windows_affected,
       count(DISTINCT (metric_name, window_start)) - count(DISTINCT (metric_name, window_start)) FILTER (NOT late)
           AS windows_missed,
       max(epoch_us(arrival) - epoch_us(ts)) / 1e6 AS max_delay_sec
FROM (SELECT *, arrival >= window_start + INTERVAL 15 MINUTE AS late FROM known_points)
GROUP BY ALL
