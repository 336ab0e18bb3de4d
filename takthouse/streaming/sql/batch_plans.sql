-- The plan columns of the production fact.
-- uses: production_fact
SELECT batch_id, order_id, date_id, line_id, shift_id, batch_planned_start, batch_planned_end, planned_min, slippage_min
FROM production_fact
