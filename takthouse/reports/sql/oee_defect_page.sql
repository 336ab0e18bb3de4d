-- Headline figures and worst defect types for every choice of period, line, shift and model with production.
-- uses: report_periods, oee_daily, production_fact, quality_fact, defect_fact
WITH made AS (
    SELECT date_id, line_id, shift_id, model_id,
           CASE WHEN sum(qty_planned) > 0 THEN sum(qty_out) / sum(qty_planned) ELSE 0 END AS performance
    FROM production_fact
    GROUP BY ALL
), inspected AS (
    SELECT date_id, line_id, shift_id, model_id,
           CASE WHEN sum(qty_inspected) > 0 THEN sum(qty_passed) / sum(qty_inspected) END AS quality
    FROM quality_fact
    GROUP BY ALL
), factors AS (
    SELECT date_id, line_id, shift_id, 'All' AS model_choice, availability, performance, quality FROM oee_daily
    UNION ALL
    SELECT date_id, line_id, shift_id, model_id::VARCHAR, availability, made.performance, coalesce(inspected.quality, 0)
    FROM made
    JOIN oee_daily USING (date_id, line_id, shift_id)
    LEFT JOIN inspected USING (date_id, line_id, shift_id, model_id)
), figures AS (
    SELECT period_name, line_choice, shift_choice, model_choice,
           count(*) AS group_count,
           100 * avg(availability * performance * quality) AS oee_pct,
           100 * avg(availability) AS availability_pct,
           100 * avg(performance) AS performance_pct,
           100 * avg(quality) AS quality_pct
    FROM factors JOIN report_periods ON date_id >= start_date_id,
         unnest([line_id::VARCHAR, 'All']) lines (line_choice),
         unnest([['DAY', 'NIGHT'][shift_id], 'All']) shifts (shift_choice)
    GROUP BY ALL
), per_type AS (
    SELECT period_name, line_choice, shift_choice, model_choice, defect_code, sum(qty_affected) AS units
    FROM defect_fact
         LEFT JOIN (SELECT qc_id, shift_id FROM quality_fact) USING (qc_id)
         JOIN report_periods ON date_id >= start_date_id,
         unnest([line_id::VARCHAR, 'All']) lines (line_choice),
         unnest([['DAY', 'NIGHT'][shift_id], 'All']) shifts (shift_choice),
         unnest([model_id::VARCHAR, 'All']) models (model_choice)
    GROUP BY ALL
), pareto AS (
    SELECT period_name, line_choice, shift_choice, model_choice,
           sum(units) AS units,
           list(defect_code ORDER BY units DESC, defect_code) AS worst_first
    FROM per_type
    GROUP BY ALL
)
SELECT figures.*, coalesce(units, 0)::BIGINT AS defect_qty, array_to_string(worst_first[:10], ',') AS top_defects
FROM figures
LEFT JOIN pareto USING (period_name, line_choice, shift_choice, model_choice)
