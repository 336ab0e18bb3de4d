-- Every downtime event with its minutes. Adding half the divisor away from zero makes the division round.
SELECT event_id, machine_id, start_ts, end_ts,
       ((micros + sign(micros) * 300000) // 600000 * 0.01)::DECIMAL(18, 2) AS duration_min
FROM (SELECT *, epoch_us(end_ts) - epoch_us(start_ts) AS micros FROM downtime_event)
