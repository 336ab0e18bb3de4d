-- Findings, affected units and share of each defect type.
-- uses: defect_fact
WITH per_type AS (
    SELECT defect_code, count(*) AS occurrence_count, sum(qty_affected) AS part, sum(sum(qty_affected)) OVER () AS total
    FROM defect_fact
    GROUP BY defect_code
)
SELECT defect_code, parent_code AS category, severity, occurrence_count,
       part::BIGINT AS total_qty_affected,
       coalesce(((20000 * part + sign(part) * abs(total)) // nullif(2 * total, 0))::BIGINT * 0.01, 0)::DECIMAL(18, 2)
           AS pct_of_total
FROM per_type
JOIN defect_type USING (defect_code)
