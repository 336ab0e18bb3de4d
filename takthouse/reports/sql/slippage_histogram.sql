-- Slippage in twenty equal bins, overall and per adherence status.
-- uses: schedule_adherence
WITH chosen AS (
    SELECT unnest(['All', adherence_status]) AS status_choice, slippage_min
    FROM schedule_adherence
    WHERE slippage_min IS NOT NULL
), bins AS (
    SELECT status_choice, n::INT AS bin_no,
           (lowest + spread * (n - 1) * 0.05)::DECIMAL(18, 4) AS bin_low,
           (lowest + spread * n * 0.05)::DECIMAL(18, 4) AS bin_high
    FROM (SELECT status_choice, min(slippage_min) AS lowest, max(slippage_min) - min(slippage_min) AS spread
          FROM chosen
          GROUP BY ALL),
         generate_series(1, 20) numbers (n)
)
SELECT bins.*, count(slippage_min) AS batch_count
FROM bins
LEFT JOIN chosen
    ON chosen.status_choice = bins.status_choice AND slippage_min >= bin_low
        AND (slippage_min < bin_high OR bin_no = 20)
GROUP BY ALL
