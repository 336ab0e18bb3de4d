-- Each complete batch with its share of the order's plan, its slippage and its yield.
-- (2n + sign(n) |d|) // 2d is n / d, rounded half away from zero.
-- uses: closed_batches
WITH numerators AS (
    SELECT *,
           nullif(total_qty, 0) AS total,
           nullif(qty_planned, 0)::HUGEINT AS planned,
           epoch(date_trunc('second', end_time) - date_trunc('second', start_time))::HUGEINT AS run_seconds,
           epoch(date_trunc('second', planned_end) - date_trunc('second', planned_start))::HUGEINT * qty_planned
               AS share,
           run_seconds * total_qty - share AS overrun,
           (epoch_us(planned_end) - epoch_us(planned_start)) * prior_qty AS opening,
           (epoch_us(planned_end) - epoch_us(planned_start)) * (prior_qty + qty_planned) AS closing
    FROM closed_batches
    WHERE start_time IS NOT NULL AND qty_out IS NOT NULL
)
SELECT batch_id, order_id,
       strftime(end_time, '%Y%m%d')::INT AS date_id,
       line_id, shift_id, model_id,
       qty_planned::BIGINT AS qty_planned,
       qty_out::BIGINT AS qty_out,
       (((200 * run_seconds + sign(run_seconds) * 60) // 120)::BIGINT * 0.01)::DECIMAL(18, 2) AS duration_min,
       (((20000 * qty_out::HUGEINT + sign(qty_out) * abs(planned)) // (2 * planned))::BIGINT * 0.0001)::DECIMAL(18, 4)
           AS yield_rate,
       planned_start + to_microseconds(((2 * opening + sign(opening) * abs(total)) // (2 * total))::BIGINT)
           AS batch_planned_start,
       planned_start + to_microseconds(((2 * closing + sign(closing) * abs(total)) // (2 * total))::BIGINT)
           AS batch_planned_end,
       (((200 * share + sign(share) * abs(60 * total)) // (120 * total))::BIGINT * 0.01)::DECIMAL(18, 2) AS planned_min,
       (((200 * overrun + sign(overrun) * abs(60 * total)) // (120 * total))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS slippage_min,
       start_time, end_time
FROM numerators
