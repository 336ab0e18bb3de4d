-- Rows and control total of each fact per day.
-- uses: record_measures, sensor_fact
SELECT fact_name, date_id, count(*) AS row_count, sum(measure)::DECIMAL(18, 2) AS control_total
FROM (
    SELECT fact_name, date_id, measure FROM record_measures
    UNION ALL SELECT 'sensor', date_id, sample_count FROM sensor_fact
)
GROUP BY ALL
