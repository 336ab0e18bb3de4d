-- Each rated inspection with statistics of all sensor windows that overlap its batch's run.
-- uses: production_fact, quality_fact, known_windows
SELECT q.qc_id, p.batch_id, p.order_id, p.model_id, p.line_id,
       hour(p.start_time)::INT AS hour_of_day,
       p.qty_planned, p.duration_min, p.planned_min, p.slippage_min,
       p.slippage_min::DOUBLE / nullif(p.planned_min, 0)::DOUBLE AS slippage_ratio,
       avg(avg_value) FILTER (metric_name = 'temperature_c') AS temp_avg,
       max(max_value) FILTER (metric_name = 'temperature_c') AS temp_max,
       CASE
           WHEN stddev_samp(avg_value) FILTER (metric_name = 'temperature_c') >= 1e-6
               THEN stddev_samp(avg_value) FILTER (metric_name = 'temperature_c')
           WHEN temp_avg IS NOT NULL THEN 0
       END AS temp_std,
       avg(avg_value) FILTER (metric_name = 'vibration_g') AS vib_avg,
       max(max_value) FILTER (metric_name = 'vibration_g') AS vib_max,
       CASE
           WHEN stddev_samp(avg_value) FILTER (metric_name = 'vibration_g') >= 1e-6
               THEN stddev_samp(avg_value) FILTER (metric_name = 'vibration_g')
           WHEN vib_avg IS NOT NULL THEN 0
       END AS vib_std,
       avg(avg_value) FILTER (metric_name = 'cycle_count') AS cycle_avg,
       avg(avg_value) FILTER (metric_name = 'current_a') AS current_avg,
       max(max_value) FILTER (metric_name = 'current_a') AS current_max,
       avg(avg_value) FILTER (metric_name = 'voltage_v') AS voltage_avg,
       min(min_value) FILTER (metric_name = 'voltage_v') AS voltage_min,
       max(max_value) FILTER (metric_name = 'voltage_v') AS voltage_max,
       q.defect_rate_pct, q.qty_failed
FROM quality_fact q
JOIN production_fact p USING (batch_id)
LEFT JOIN known_windows w ON w.window_start < p.end_time AND w.window_end > p.start_time
WHERE q.defect_rate_pct IS NOT NULL
GROUP BY ALL
