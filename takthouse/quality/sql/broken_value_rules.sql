-- The rows that break each value rule.
SELECT *
FROM (
    SELECT 'battery_model', 'is_active', count(*), count(*) FILTER (is_active NOT IN ('Y', 'N')) FROM battery_model
    UNION ALL
    SELECT 'event_reason', 'is_planned', count(*), count(*) FILTER (is_planned NOT IN ('Y', 'N')) FROM event_reason
    UNION ALL
    SELECT 'defect_type', 'severity', count(*), count(*) FILTER (severity < 1 OR severity > 5) FROM defect_type
    UNION ALL
    SELECT 'defect_type', 'parent_code', count(*), count(*) FILTER (parent_code = defect_code) FROM defect_type
    UNION ALL
    SELECT 'production_order', 'qty_ordered', count(*), count(*) FILTER (qty_ordered <= 0) FROM production_order
    UNION ALL
    SELECT 'production_order', 'planned_end', count(*), count(*) FILTER (planned_end <= planned_start)
    FROM production_order
    UNION ALL
    SELECT 'production_batch', 'qty_planned', count(*), count(*) FILTER (qty_planned <= 0) FROM production_batch
    UNION ALL
    SELECT 'production_batch', 'qty_out', count(*), count(*) FILTER (qty_out < 0) FROM production_batch
    UNION ALL
    SELECT 'production_batch', 'end_time', count(*), count(*) FILTER (end_time <= start_time) FROM production_batch
    UNION ALL
    SELECT 'qc_record', 'qty_inspected', count(*), count(*) FILTER (qty_inspected <= 0) FROM qc_record
    UNION ALL
    SELECT 'qc_record', 'qty_passed', count(*), count(*) FILTER (qty_passed < 0) FROM qc_record
    UNION ALL
    SELECT 'qc_record', 'qty_failed', count(*), count(*) FILTER (qty_failed < 0) FROM qc_record
    UNION ALL
    SELECT 'qc_record', 'total', count(*), count(*) FILTER (qty_passed::BIGINT + qty_failed <> qty_inspected)
    FROM qc_record
    UNION ALL
    SELECT 'qc_defect', 'qty_affected', count(*), count(*) FILTER (qty_affected <= 0) FROM qc_defect
    UNION ALL
    SELECT 'downtime_event', 'end_ts', count(*), count(*) FILTER (end_ts <= start_ts) FROM downtime_event
) rules (table_name, column_name, rows_checked, rows_bad)
