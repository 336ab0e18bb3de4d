-- Null and repeated business keys, and incomplete rows, per table.
WITH per_key (table_name, has_null, copies, incomplete) AS (
    SELECT 'production_order', order_id IS NULL, count(*), 0
    FROM production_order GROUP BY order_id
    UNION ALL
    SELECT 'production_batch', batch_id IS NULL, count(*),
           count(*) FILTER (end_time IS NOT NULL AND (start_time IS NULL OR qty_out IS NULL))
    FROM production_batch GROUP BY batch_id
    UNION ALL
    SELECT 'batch_status_event', batch_id IS NULL OR event_ts IS NULL, count(*), 0
    FROM batch_status_event GROUP BY batch_id, event_ts
    UNION ALL
    SELECT 'qc_record', batch_id IS NULL OR inspected_at IS NULL, count(*), 0
    FROM qc_record GROUP BY batch_id, inspected_at
    UNION ALL
    SELECT 'qc_defect', qc_id IS NULL OR defect_code IS NULL, count(*), 0
    FROM qc_defect GROUP BY qc_id, defect_code
    UNION ALL
    SELECT 'downtime_event', machine_id IS NULL OR start_ts IS NULL, count(*), 0
    FROM downtime_event GROUP BY machine_id, start_ts
    UNION ALL
    SELECT 'sensor_reading', measurement IS NULL OR machine_code IS NULL OR metric_name IS NULL OR ts IS NULL, count(*),
           count(*) FILTER (value IS NULL OR NOT isfinite(value))
    FROM sensor_reading GROUP BY measurement, machine_code, metric_name, ts
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (copies > 1 AND NOT has_null) AS repeated_keys,
       coalesce(sum(copies - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows,
       coalesce(sum(incomplete), 0)::BIGINT AS incomplete_rows
FROM unnest([
    'production_order', 'production_batch', 'batch_status_event', 'qc_record', 'qc_defect', 'downtime_event',
    'sensor_reading'
]) names (table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
