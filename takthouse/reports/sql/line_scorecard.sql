-- The figures of each line and day across all five facts.
-- uses: production_fact, quality_fact, defect_fact, downtime_fact, sensor_fact
SELECT line_id, date_id, name AS line_name,
       coalesce(batches, 0) AS batch_count,
       coalesce(made, 0)::BIGINT AS qty_out,
       coalesce(inspected, 0)::BIGINT AS qty_inspected,
       coalesce(failed, 0)::BIGINT AS qty_failed,
       coalesce(affected, 0)::BIGINT AS defect_qty,
       coalesce(stopped, 0)::DECIMAL(18, 2) AS downtime_min,
       coalesce(sensed, 0) AS sensor_windows
FROM (SELECT line_id, date_id, count(*) AS batches, sum(qty_out) AS made FROM production_fact GROUP BY ALL) p
FULL JOIN (
    SELECT line_id, date_id, sum(qty_inspected) AS inspected, sum(qty_failed) AS failed FROM quality_fact GROUP BY ALL
) q USING (line_id, date_id)
FULL JOIN (SELECT line_id, date_id, sum(qty_affected) AS affected FROM defect_fact GROUP BY ALL) f
    USING (line_id, date_id)
FULL JOIN (SELECT line_id, date_id, sum(duration_min) AS stopped FROM downtime_fact GROUP BY ALL) d
    USING (line_id, date_id)
FULL JOIN (
    SELECT line_id, date_id, count(*) AS sensed FROM sensor_fact JOIN machine USING (machine_id) GROUP BY ALL
) s USING (line_id, date_id)
JOIN production_line USING (line_id)
