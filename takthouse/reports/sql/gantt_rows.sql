-- The planned and the actual bar of each batch.
-- uses: production_fact
SELECT batch_id, 'PLANNED' AS phase, order_id,
       batch_planned_start AS bar_start, batch_planned_end AS bar_end, 'PLAN' AS bar_class
FROM production_fact
WHERE batch_planned_start IS NOT NULL
UNION ALL
SELECT batch_id, 'ACTUAL', order_id, start_time, end_time, CASE WHEN slippage_min > 15 THEN 'LATE' ELSE 'OK' END
FROM production_fact
