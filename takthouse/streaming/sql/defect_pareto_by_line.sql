-- Findings, affected units and share of each defect type on each line.
-- uses: defect_fact
SELECT line_id, defect_code, occurrence_count,
       part::BIGINT AS total_qty_affected,
       coalesce(((20000 * part + sign(part) * abs(total)) // nullif(2 * total, 0))::BIGINT * 0.01, 0)::DECIMAL(18, 2)
           AS pct_of_line
FROM (
    SELECT line_id, defect_code,
           count(*) AS occurrence_count,
           sum(qty_affected) AS part,
           sum(sum(qty_affected)) OVER (PARTITION BY line_id) AS total
    FROM defect_fact
    GROUP BY line_id, defect_code
)
