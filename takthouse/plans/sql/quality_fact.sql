-- Each inspection of a closed batch that has a start, with its defect rate.
-- uses: inspection_extract, closed_batches
SELECT qc_id, batch_id,
       strftime(inspected_at, '%Y%m%d')::INT AS date_id,
       line_id, shift_id, model_id, qty_inspected, qty_passed, qty_failed,
       ((20000 * qty_failed + sign(qty_failed) * abs(qty_inspected))
           // nullif(2 * qty_inspected, 0) * 0.01)::DECIMAL(18, 2)
           AS defect_rate_pct,
       inspected_at
FROM inspection_extract
JOIN closed_batches USING (batch_id)
WHERE start_time IS NOT NULL
