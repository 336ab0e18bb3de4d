-- Every source row that a fact refuses, with the first reason that applies.
WITH batch AS (
    SELECT b.*,
           CASE
               WHEN o.order_id IS NULL THEN 'NO_ORDER'
               WHEN b.line_id NOT IN (SELECT line_id FROM production_line) THEN 'NO_LINE'
               WHEN o.model_id NOT IN (SELECT model_id FROM battery_model) THEN 'NO_MODEL'
           END AS fault
    FROM production_batch b
    LEFT JOIN production_order o ON o.order_id = b.order_id
), judged AS (
    SELECT 'production' AS fact_name, batch_id AS src_id, '' AS defect_code,
           coalesce(fault, CASE WHEN start_time IS NULL THEN 'NO_START' WHEN qty_out IS NULL THEN 'NO_QTY' END)
               AS reason
    FROM batch
    WHERE end_time IS NOT NULL
    UNION ALL
    SELECT 'quality', qc_id, '',
           CASE
               WHEN b.batch_id IS NULL THEN 'NO_BATCH'
               WHEN end_time IS NULL THEN NULL
               WHEN fault IS NOT NULL THEN fault
               WHEN start_time IS NULL THEN 'NO_START'
           END
    FROM qc_record q
    LEFT JOIN batch b ON b.batch_id = q.batch_id
    UNION ALL
    SELECT 'defect', d.qc_id, d.defect_code,
           CASE
               WHEN q.qc_id IS NULL THEN 'NO_QC'
               WHEN b.batch_id IS NULL THEN 'NO_BATCH'
               WHEN end_time IS NULL THEN NULL
               WHEN fault IS NOT NULL THEN fault
               WHEN d.defect_code NOT IN (SELECT defect_code FROM defect_type WHERE category = 'LEAF') THEN 'NOT_LEAF'
           END
    FROM qc_defect d
    LEFT JOIN qc_record q ON q.qc_id = d.qc_id
    LEFT JOIN batch b ON b.batch_id = q.batch_id
    UNION ALL
    SELECT 'downtime', event_id, '',
           CASE
               WHEN m.machine_id IS NULL THEN 'NO_MACHINE'
               WHEN e.reason_code NOT IN (SELECT reason_code FROM event_reason) THEN 'NO_REASON'
               WHEN m.line_id NOT IN (SELECT line_id FROM production_line) THEN 'NO_LINE'
           END
    FROM downtime_event e
    LEFT JOIN machine m ON m.machine_id = e.machine_id
    WHERE end_ts IS NOT NULL
)
SELECT * FROM judged WHERE reason IS NOT NULL
