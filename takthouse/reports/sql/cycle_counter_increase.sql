-- Cycles per machine and quarter hour from a counter that restarts at zero.
-- uses: known_points
SELECT machine_code, window_start,
       sum(CASE WHEN previous IS NULL THEN 0 WHEN value < previous THEN value ELSE value - previous END) AS cycles,
       count(*) FILTER (value < previous) AS restarts,
       max(value) - min(value) AS value_spread
FROM (
    SELECT *, lag(value) OVER (PARTITION BY machine_code ORDER BY ts, value) AS previous
    FROM known_points
    WHERE metric_name = 'cycle_count'
)
GROUP BY ALL
