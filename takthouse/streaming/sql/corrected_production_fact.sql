-- The production fact of the batches' current versions.
-- uses: production_batch, production_fact
SELECT batch_id, change_id, production_fact.* EXCLUDE (batch_id, start_time, end_time)
FROM production_fact
JOIN production_batch USING (batch_id)
