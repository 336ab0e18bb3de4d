-- The shift calendar with the orders and batches that begin in each shift.
WITH midnights AS (
    SELECT unnest(generate_series(min(planned_start)::DATE - 1, max(planned_start)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM production_order
), shifts AS (
    SELECT midnight::DATE AS shift_date, shift_code,
           midnight + starts_after::INTERVAL AS shift_start,
           midnight + ends_after::INTERVAL AS shift_end
    FROM midnights,
         (VALUES ('DAY', '07:30:00', '16:30:00'), ('NIGHT', '17:30:00', '30:30:00'))
             s (shift_code, starts_after, ends_after)
)
SELECT *,
       (SELECT count(*) FROM production_order WHERE planned_start >= shift_start AND planned_start < shift_end)
           AS order_count,
       (SELECT count(*) FROM production_batch WHERE start_time >= shift_start AND start_time < shift_end) AS batch_count
FROM shifts
