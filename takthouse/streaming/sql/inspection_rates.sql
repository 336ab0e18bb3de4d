-- The keys and the defect rate of the quality fact.
-- uses: quality_fact
SELECT qc_id, batch_id, date_id, line_id, shift_id, model_id, qty_inspected, qty_failed, defect_rate_pct
FROM quality_fact
