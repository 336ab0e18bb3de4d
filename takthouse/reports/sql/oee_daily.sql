-- OEE and its three factors per day, line and shift with production.
-- uses: production_fact, quality_fact, downtime_fact
WITH made AS (
    SELECT date_id, line_id, shift_id,
           sum(qty_out)::BIGINT AS total_qty_out,
           sum(qty_planned)::BIGINT AS total_qty_planned,
           sum(planned_min)::DECIMAL(18, 2) AS planned_min
    FROM production_fact
    GROUP BY ALL
), inspected AS (
    SELECT date_id, line_id, shift_id,
           sum(qty_inspected)::BIGINT AS total_inspected,
           sum(qty_passed)::BIGINT AS total_passed
    FROM quality_fact
    GROUP BY ALL
), stopped AS (
    SELECT date_id, line_id, shift_id, sum(duration_min) AS lost FROM downtime_fact WHERE is_planned = 'N' GROUP BY ALL
)
SELECT date_id, line_id, shift_id,
       CASE WHEN planned_min > 0 THEN (planned_min - coalesce(lost, 0))::DOUBLE / planned_min::DOUBLE ELSE 0 END
           AS availability,
       CASE WHEN total_qty_planned > 0 THEN total_qty_out::DOUBLE / total_qty_planned ELSE 0 END AS performance,
       CASE WHEN total_inspected > 0 THEN total_passed::DOUBLE / total_inspected ELSE 0 END AS quality,
       availability * performance * quality AS oee,
       total_qty_out, total_qty_planned, planned_min,
       coalesce(lost, 0)::DECIMAL(18, 2) AS downtime_min,
       total_inspected, total_passed
FROM made
LEFT JOIN inspected USING (date_id, line_id, shift_id)
LEFT JOIN stopped USING (date_id, line_id, shift_id)
