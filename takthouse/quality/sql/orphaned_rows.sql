-- The rows whose foreign key finds no parent.
SELECT *
FROM (
    SELECT 'machine', 'line_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT line_id AS v, v NOT IN (SELECT line_id FROM production_line) AS lost
          FROM machine)
    UNION ALL
    SELECT 'defect_type', 'parent_code', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT parent_code AS v, v NOT IN (SELECT defect_code FROM defect_type) AS lost
          FROM defect_type)
    UNION ALL
    SELECT 'production_order', 'model_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT model_id AS v, v NOT IN (SELECT model_id FROM battery_model) AS lost
          FROM production_order)
    UNION ALL
    SELECT 'production_batch', 'order_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT order_id AS v, v NOT IN (SELECT order_id FROM production_order) AS lost
          FROM production_batch)
    UNION ALL
    SELECT 'production_batch', 'line_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT line_id AS v, v NOT IN (SELECT line_id FROM production_line) AS lost
          FROM production_batch)
    UNION ALL
    SELECT 'batch_status_event', 'batch_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT batch_id AS v, v NOT IN (SELECT batch_id FROM production_batch) AS lost
          FROM batch_status_event)
    UNION ALL
    SELECT 'batch_status_event', 'status_code', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT status_code AS v,
            v NOT IN ('CREATED', 'STARTED', 'PAUSED', 'RESUMED', 'HELD', 'COMPLETED', 'ABORTED') AS lost
          FROM batch_status_event)
    UNION ALL
    SELECT 'batch_status_event', 'reason_code', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT reason_code AS v, v NOT IN (SELECT reason_code FROM event_reason) AS lost
          FROM batch_status_event)
    UNION ALL
    SELECT 'qc_record', 'batch_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT batch_id AS v, v NOT IN (SELECT batch_id FROM production_batch) AS lost
          FROM qc_record)
    UNION ALL
    SELECT 'qc_defect', 'qc_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT qc_id AS v, v NOT IN (SELECT qc_id FROM qc_record) AS lost
          FROM qc_defect)
    UNION ALL
    SELECT 'qc_defect', 'defect_code', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT defect_code AS v, v NOT IN (SELECT defect_code FROM defect_type) AS lost
          FROM qc_defect)
    UNION ALL
    SELECT 'downtime_event', 'machine_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT machine_id AS v, v NOT IN (SELECT machine_id FROM machine) AS lost
          FROM downtime_event)
    UNION ALL
    SELECT 'downtime_event', 'batch_id', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT batch_id AS v, v NOT IN (SELECT batch_id FROM production_batch) AS lost
          FROM downtime_event)
    UNION ALL
    SELECT 'downtime_event', 'reason_code', count(v), count(v) FILTER (lost), count(DISTINCT v) FILTER (lost)
    FROM (SELECT reason_code AS v, v NOT IN (SELECT reason_code FROM event_reason) AS lost
          FROM downtime_event)
) links (table_name, column_name, rows_checked, orphan_rows, orphan_values)
