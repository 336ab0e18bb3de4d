-- Each order's batches in planned sequence.
-- uses: production_fact
SELECT order_id,
       row_number() OVER (PARTITION BY order_id ORDER BY batch_planned_start NULLS LAST, batch_id) AS seq_no,
       batch_id, batch_planned_start, batch_planned_end,
       start_time AS actual_start,
       end_time AS actual_end,
       slippage_min
FROM production_fact
