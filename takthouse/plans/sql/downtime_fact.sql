-- Each closed stop on a known line, booked on the day and shift in which it began.
-- uses: downtime_extract
SELECT event_id,
       strftime(start_ts, '%Y%m%d')::INT AS date_id,
       line_id,
       CASE WHEN start_ts::TIME >= TIME '07:30' AND start_ts::TIME < TIME '16:30' THEN 1 ELSE 2 END AS shift_id,
       machine_id, batch_id, reason_code, is_planned, duration_min, start_ts, end_ts
FROM downtime_extract
WHERE line_id IN (SELECT line_id FROM production_line)
