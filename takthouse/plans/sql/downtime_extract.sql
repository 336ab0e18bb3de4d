-- Closed downtime with its machine's line and its reason's planned flag.
-- uses: downtime_minutes
SELECT e.event_id,
       time_bucket(INTERVAL 15 MINUTE, e.end_ts) AS interval_start,
       e.machine_id, m.machine_code, m.line_id, e.batch_id, e.reason_code, r.is_planned,
       e.start_ts, e.end_ts, d.duration_min
FROM downtime_event e
JOIN downtime_minutes d USING (event_id)
JOIN machine m ON m.machine_id = e.machine_id
JOIN event_reason r USING (reason_code)
WHERE e.end_ts IS NOT NULL
