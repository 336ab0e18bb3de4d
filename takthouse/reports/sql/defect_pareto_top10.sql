-- The ten worst defect types of each period with their cumulative share.
-- uses: report_periods, defect_fact
WITH per_type AS (
    SELECT period_name, defect_code,
           sum(qty_affected) AS part,
           sum(sum(qty_affected)) OVER (PARTITION BY period_name) AS total
    FROM report_periods
    JOIN defect_fact ON date_id >= start_date_id
    GROUP BY period_name, defect_code
), ranked AS (
    SELECT period_name,
           row_number() OVER (PARTITION BY period_name ORDER BY part DESC, defect_code)::INT AS rank_no,
           defect_code,
           part::BIGINT AS total_qty_affected,
           coalesce(((20000 * part + sign(part) * abs(total))
               // nullif(2 * total, 0))::BIGINT * 0.01, 0)::DECIMAL(18, 2)
               AS pct_of_total
    FROM per_type
)
SELECT *, (sum(pct_of_total) OVER (PARTITION BY period_name ORDER BY rank_no))::DECIMAL(18, 2) AS cum_pct
FROM ranked
WHERE rank_no <= 10
