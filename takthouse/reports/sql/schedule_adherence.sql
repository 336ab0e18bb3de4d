-- Planned against actual run of each batch.
-- uses: production_fact
SELECT batch_id, order_id, date_id, model_code,
       production_line.name AS line_name,
       CASE shift_id WHEN 1 THEN 'Day Shift' ELSE 'Night Shift' END AS shift_name,
       qty_planned, qty_out, batch_planned_start, batch_planned_end,
       start_time AS actual_start,
       end_time AS actual_end,
       planned_min,
       duration_min AS actual_min,
       slippage_min,
       CASE WHEN slippage_min <= 5 THEN 'ON_TIME' WHEN slippage_min <= 15 THEN 'MINOR_LATE' ELSE 'LATE' END
           AS adherence_status,
       yield_rate
FROM production_fact
JOIN production_line USING (line_id)
JOIN battery_model USING (model_id)
