-- The rows that each interval brings to each staging table.
-- uses: production_extract, inspection_extract, finding_extract, downtime_extract
SELECT interval_start, staging_table, count(*) AS row_count
FROM (
    SELECT interval_start, 'stg_production_batch' AS staging_table FROM production_extract
    UNION ALL SELECT interval_start, 'stg_qc_record' FROM inspection_extract
    UNION ALL SELECT interval_start, 'stg_qc_defect' FROM finding_extract
    UNION ALL SELECT interval_start, 'stg_downtime_event' FROM downtime_extract
)
GROUP BY ALL
