-- The stops in each machine's run signal, and whether the downtime log has them.
-- uses: known_points
WITH ticks AS (
    SELECT machine_code, machine_id, ts, bool_or(value = 0) AS stopped
    FROM known_points
    WHERE metric_name = 'machine_state_num'
    GROUP BY ALL
), marked AS (
    SELECT *, coalesce(lag(stopped) OVER w AND ts <= lag(ts) OVER w + INTERVAL 5 MINUTE, false) AS continues
    FROM ticks
    WINDOW w AS (PARTITION BY machine_code ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY machine_code ORDER BY ts) AS episode
    FROM marked
    WHERE stopped
), episodes AS (
    SELECT machine_code, machine_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS tick_count
    FROM numbered
    GROUP BY machine_code, machine_id, episode
)
SELECT machine_code, first_ts, last_ts, tick_count,
       EXISTS (
           SELECT 1 FROM downtime_event d
           WHERE d.machine_id = e.machine_id AND start_ts <= last_ts AND end_ts >= first_ts
       ) AS is_logged
FROM episodes e
