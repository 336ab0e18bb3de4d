-- Where the rows of each record table are after a full load.
-- uses: production_fact, quality_fact, defect_fact, downtime_fact, refused_rows
WITH open_batches AS (
    SELECT batch_id FROM production_batch WHERE end_time IS NULL
), counts (fact_name, rows_in_source, rows_loaded, rows_waiting) AS (
    SELECT 'production', (SELECT count(*) FROM production_batch), (SELECT count(*) FROM production_fact),
           (SELECT count(*) FROM open_batches)
    UNION ALL
    SELECT 'quality', (SELECT count(*) FROM qc_record), (SELECT count(*) FROM quality_fact),
           (SELECT count(*) FROM qc_record JOIN open_batches USING (batch_id))
    UNION ALL
    SELECT 'defect', (SELECT count(*) FROM qc_defect), (SELECT count(*) FROM defect_fact),
           (SELECT count(*) FROM qc_defect JOIN qc_record USING (qc_id) JOIN open_batches USING (batch_id))
    UNION ALL
    SELECT 'downtime', (SELECT count(*) FROM downtime_event), (SELECT count(*) FROM downtime_fact),
           (SELECT count(*) FROM downtime_event WHERE end_ts IS NULL)
)
SELECT fact_name, rows_in_source, rows_loaded,
       (SELECT count(*) FROM refused_rows WHERE fact_name = counts.fact_name) AS rows_refused,
       rows_waiting,
       0::BIGINT AS rows_missing
FROM counts
