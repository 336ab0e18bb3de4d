-- Each order's output so far, with its late and its open batches.
-- uses: production_fact
SELECT o.order_id,
       o.qty_ordered::BIGINT AS qty_ordered,
       o.planned_end,
       count(*) AS batch_count,
       sum(qty_out)::BIGINT AS qty_out,
       min(start_time) AS first_start,
       max(end_time) AS last_end,
       count(*) FILTER (slippage_min > 15 OR slippage_min IS NULL) AS late_batches,
       (SELECT count(*) FROM production_batch b WHERE b.order_id = o.order_id AND b.end_time IS NULL) AS open_batches
FROM production_order o
JOIN production_fact USING (order_id)
GROUP BY o.order_id, o.qty_ordered, o.planned_end
