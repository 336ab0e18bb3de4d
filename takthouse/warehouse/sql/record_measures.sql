-- Every fact row that comes from production records, with its control measure and the time that it is extracted by.
-- uses: production_fact, quality_fact, defect_fact, downtime_fact
SELECT 'production' AS fact_name, date_id, qty_out AS measure, end_time AS extracted_by FROM production_fact
UNION ALL SELECT 'quality', date_id, qty_failed, inspected_at FROM quality_fact
UNION ALL SELECT 'defect', date_id, qty_affected, inspected_at FROM defect_fact JOIN qc_record USING (qc_id)
UNION ALL SELECT 'downtime', date_id, duration_min, end_ts FROM downtime_fact
