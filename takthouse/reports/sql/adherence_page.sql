-- The items of the schedule page's panels, for every choice of period and status.
-- uses: report_periods, schedule_adherence
WITH shown AS (
    SELECT *,
           count(*) OVER (PARTITION BY period_name, status_choice) AS page_size,
           row_number() OVER (PARTITION BY period_name, status_choice ORDER BY slippage_min DESC NULLS LAST, batch_id)
               AS place
    FROM schedule_adherence JOIN report_periods ON date_id >= start_date_id,
         unnest([adherence_status, 'All']) statuses (status_choice)
), items AS (
    SELECT 'WORST' AS panel, batch_id::VARCHAR AS item, place::INT AS rank_no, * FROM shown WHERE place <= 50
    UNION ALL SELECT 'STATUS', adherence_status, NULL, * FROM shown
    UNION ALL SELECT 'TREND', batch_planned_start::DATE::VARCHAR, NULL, * FROM shown
    UNION ALL SELECT 'ORDER', order_id::VARCHAR, NULL, * FROM shown
)
SELECT period_name, status_choice, panel, item, rank_no,
       count(*) AS batch_count,
       100 * count(*) / any_value(page_size) AS pct_of_page,
       avg(slippage_min) AS avg_slippage_min
FROM items
WHERE item IS NOT NULL
GROUP BY ALL
