-- The share of each adherence status for each choice of line and model.
-- uses: production_fact, schedule_adherence
SELECT coalesce(line_id::VARCHAR, 'All') AS line_choice,
       coalesce(model_id::VARCHAR, 'All') AS model_choice,
       count(*) AS total_batches,
       100 * (count(*) FILTER (adherence_status = 'ON_TIME'))::DOUBLE / greatest(count(*), 1) AS on_time_pct,
       100 * (count(*) FILTER (adherence_status = 'MINOR_LATE'))::DOUBLE / greatest(count(*), 1) AS minor_late_pct,
       100 * (count(*) FILTER (adherence_status = 'LATE'))::DOUBLE / greatest(count(*), 1) AS late_pct
FROM production_fact
JOIN schedule_adherence USING (batch_id)
GROUP BY CUBE (line_id, model_id)
