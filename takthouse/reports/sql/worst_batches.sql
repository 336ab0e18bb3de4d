-- The fifty batches with the greatest slippage.
-- uses: schedule_adherence
SELECT row_number() OVER (ORDER BY slippage_min DESC NULLS LAST, batch_id)::INT AS rank_no,
       batch_id, order_id, model_code, line_name, shift_name, batch_planned_start, actual_start,
       planned_min, actual_min, slippage_min, adherence_status, yield_rate
FROM schedule_adherence
QUALIFY rank_no <= 50
