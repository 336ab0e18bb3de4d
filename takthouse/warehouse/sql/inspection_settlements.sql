-- Each inspection against the version of its batch that the first run to see it closed saw.
-- What a run sees changes only in runs with a booking, so only those and the inspection's own are tried.
-- uses: inspection_extract
WITH tried AS (
    SELECT qc_id, batch_id, interval_start AS run FROM inspection_extract
    UNION
    SELECT qc_id, batch_id, time_bucket(INTERVAL 15 MINUTE, changed_at)
    FROM inspection_extract JOIN production_batch_change USING (batch_id)
    WHERE changed_at >= interval_start
), seen AS (
    SELECT qc_id, run, order_id, line_id, start_time, end_time
    FROM tried JOIN production_batch_change USING (batch_id)
    WHERE changed_at < run + INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (PARTITION BY qc_id, run ORDER BY change_id DESC) = 1
), settled AS (
    SELECT seen.*, model_id,
           line_id IN (SELECT line_id FROM production_line) AND model_id IN (SELECT model_id FROM battery_model)
               AS is_known
    FROM seen LEFT JOIN production_order USING (order_id)
    WHERE end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY qc_id ORDER BY run) = 1
), loaded AS (
    SELECT qc_id,
           strftime(inspected_at, '%Y%m%d')::INT AS date_id,
           line_id,
           CASE WHEN start_time::TIME >= TIME '07:30' AND start_time::TIME < TIME '16:30' THEN 1 ELSE 2 END AS shift_id,
           model_id,
           ((20000 * qty_failed + sign(qty_failed) * abs(qty_inspected))
               // nullif(2 * qty_inspected, 0) * 0.01)::DECIMAL(18, 2) AS defect_rate_pct
    FROM inspection_extract JOIN settled USING (qc_id)
    WHERE is_known AND start_time IS NOT NULL
), findings AS (
    SELECT qc_id, count(*) AS admitted
    FROM qc_defect JOIN settled USING (qc_id) JOIN defect_type USING (defect_code)
    WHERE is_known AND category = 'LEAF'
    GROUP BY qc_id
)
SELECT qc_id, batch_id,
       CASE WHEN run IS NULL THEN 'HELD' WHEN date_id IS NULL THEN 'REFUSED' ELSE 'LOADED' END AS status,
       interval_start AS extracted_run,
       run AS settled_run,
       loaded.* EXCLUDE (qc_id),
       coalesce(admitted, 0) AS finding_count
FROM inspection_extract
LEFT JOIN settled USING (qc_id)
LEFT JOIN loaded USING (qc_id)
LEFT JOIN findings USING (qc_id)
