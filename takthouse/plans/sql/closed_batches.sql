-- Closed batches whose line, order and model exist, with their shift and their place in the order.
SELECT b.*, o.model_id, o.planned_start, o.planned_end,
       CASE WHEN b.start_time::TIME >= TIME '07:30' AND b.start_time::TIME < TIME '16:30' THEN 1 ELSE 2 END AS shift_id
FROM (
    SELECT *,
           sum(qty_planned) OVER (PARTITION BY order_id) AS total_qty,
           sum(qty_planned) OVER (PARTITION BY order_id ORDER BY batch_id) - qty_planned AS prior_qty
    FROM production_batch
) b
JOIN production_order o USING (order_id)
WHERE b.end_time IS NOT NULL
  AND b.line_id IN (SELECT line_id FROM production_line)
  AND o.model_id IN (SELECT model_id FROM battery_model)
