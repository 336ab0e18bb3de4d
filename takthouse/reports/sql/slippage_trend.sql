-- Mean slippage per planned day.
-- uses: production_fact
SELECT batch_planned_start::DATE AS planned_date, count(*) AS batch_count, avg(slippage_min::DOUBLE) AS avg_slippage_min
FROM production_fact
WHERE slippage_min IS NOT NULL
GROUP BY ALL
