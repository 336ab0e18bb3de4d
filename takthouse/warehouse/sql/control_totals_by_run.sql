-- Rows and control total per fact, day and the last of three overlapping catch-up runs that covers the row.
-- uses: record_measures
SELECT fact_name, date_id,
       CASE
           WHEN extracted_by >= TIMESTAMP '2024-03-04 12:00:00' THEN 3
           WHEN extracted_by >= TIMESTAMP '2024-02-20 00:00:00' THEN 2
           ELSE 1
       END AS run_no,
       count(*) AS row_count,
       sum(measure)::DECIMAL(18, 2) AS control_total
FROM record_measures
GROUP BY ALL
