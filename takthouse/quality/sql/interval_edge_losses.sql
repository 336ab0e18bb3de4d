-- The inspections and findings that fall in another quarter hour than their batch's end.
-- uses: quality_fact, defect_fact
SELECT line_id, date_id,
       count(*) AS inspections,
       sum(qty_failed)::BIGINT AS qty_failed,
       count(*) FILTER (lost) AS lost_inspections,
       coalesce(sum(qty_failed) FILTER (lost), 0)::BIGINT AS lost_qty_failed,
       coalesce(sum(findings) FILTER (lost), 0)::BIGINT AS lost_findings
FROM (
    SELECT q.*,
           time_bucket(INTERVAL 15 MINUTE, q.inspected_at) <> time_bucket(INTERVAL 15 MINUTE, b.end_time) AS lost,
           (SELECT count(*) FROM defect_fact d WHERE d.qc_id = q.qc_id) AS findings
    FROM quality_fact q
    JOIN production_batch b USING (batch_id)
)
GROUP BY ALL
