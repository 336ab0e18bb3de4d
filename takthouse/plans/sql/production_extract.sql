-- Closed batches with their order's plan and total quantity.
SELECT b.batch_id,
       time_bucket(INTERVAL 15 MINUTE, b.end_time) AS interval_start,
       b.order_id, b.line_id, o.model_id,
       b.qty_planned::BIGINT AS qty_planned,
       b.qty_out::BIGINT AS qty_out,
       b.start_time, b.end_time,
       o.planned_start AS order_planned_start,
       o.planned_end AS order_planned_end,
       (SELECT sum(qty_planned) FROM production_batch WHERE order_id = b.order_id)::BIGINT AS order_total_qty
FROM production_batch b
JOIN production_order o USING (order_id)
WHERE b.end_time IS NOT NULL
