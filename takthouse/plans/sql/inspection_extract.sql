-- Inspections with the interval in which they were made.
SELECT qc_id,
       time_bucket(INTERVAL 15 MINUTE, inspected_at) AS interval_start,
       batch_id,
       qty_inspected::BIGINT AS qty_inspected,
       qty_passed::BIGINT AS qty_passed,
       qty_failed::BIGINT AS qty_failed,
       inspected_at
FROM qc_record
