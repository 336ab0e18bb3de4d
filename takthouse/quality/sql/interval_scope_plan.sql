-- Each batch's planned start from its order's full history and from its own interval alone.
-- uses: closed_batches, production_fact
WITH priors AS (
    SELECT *,
           (SELECT coalesce(sum(qty_planned), 0)
            FROM production_batch earlier
            WHERE earlier.order_id = b.order_id
              AND earlier.batch_id < b.batch_id
              AND time_bucket(INTERVAL 15 MINUTE, earlier.end_time) = time_bucket(INTERVAL 15 MINUTE, b.end_time))
                  AS staged
    FROM closed_batches b
), offsets AS (
    SELECT *, (epoch_us(planned_end) - epoch_us(planned_start)) * staged AS opening FROM priors
)
SELECT batch_id, f.order_id,
       prior_qty::BIGINT AS history_prior_qty,
       staged::BIGINT AS staged_prior_qty,
       f.batch_planned_start AS history_planned_start,
       planned_start + to_microseconds(((2 * opening + sign(opening) * abs(total_qty))
           // nullif(2 * total_qty, 0))::BIGINT)
           AS staged_planned_start
FROM offsets
JOIN production_fact f USING (batch_id)
