-- The orders that have a finished batch, with the output and the late ones of those.
-- uses: schedule_adherence
SELECT order_id,
       count(*) AS batch_count,
       sum(qty_out)::BIGINT AS qty_out,
       min(actual_start) AS first_start,
       max(actual_end) AS last_end,
       count(*) FILTER (adherence_status = 'LATE') AS late_batches
FROM schedule_adherence
GROUP BY order_id
