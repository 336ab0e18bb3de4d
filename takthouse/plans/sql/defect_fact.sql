-- Each finding of a leaf defect type on a closed batch.
-- uses: closed_batches
SELECT qc_id, defect_code, batch_id,
       strftime(inspected_at, '%Y%m%d')::INT AS date_id,
       line_id, model_id,
       qty_affected::BIGINT AS qty_affected
FROM qc_defect
JOIN qc_record USING (qc_id)
JOIN closed_batches USING (batch_id)
WHERE defect_code IN (SELECT defect_code FROM defect_type WHERE category = 'LEAF')
