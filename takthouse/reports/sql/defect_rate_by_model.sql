-- The mean defect rate of each battery model.
-- uses: production_fact, quality_fact
SELECT model_id,
       'Model ' || model_id AS model_label,
       avg(defect_rate_pct::DOUBLE) AS defect_rate_pct,
       count(*) AS n_inspections,
       count(DISTINCT batch_id) AS n_batches
FROM quality_fact
WHERE qty_inspected <> 0 AND batch_id IN (SELECT batch_id FROM production_fact)
GROUP BY model_id
