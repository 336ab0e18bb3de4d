-- The batch that each stop hit.
SELECT e.event_id, m.line_id,
       count(b.batch_id) AS active_batches,
       coalesce(e.batch_id, min(b.batch_id)) AS batch_id,
       CASE WHEN e.batch_id IS NOT NULL THEN 'RECORDED' WHEN count(b.batch_id) > 0 THEN 'ACTIVE' ELSE 'NONE' END
           AS basis
FROM downtime_event e
LEFT JOIN machine m USING (machine_id)
LEFT JOIN production_batch b ON b.line_id = m.line_id AND e.start_ts BETWEEN b.start_time AND b.end_time
GROUP BY e.event_id, m.line_id, e.batch_id
