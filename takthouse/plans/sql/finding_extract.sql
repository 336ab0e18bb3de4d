-- Findings with the interval of their inspection.
-- uses: inspection_extract
SELECT qc_id, defect_code, interval_start, qty_affected::BIGINT AS qty_affected
FROM qc_defect
JOIN inspection_extract USING (qc_id)
