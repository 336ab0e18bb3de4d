-- The standard years and every other day on which a batch ended.
WITH calendar AS (
    SELECT d::DATE AS full_date FROM generate_series(DATE '2024-01-01', DATE '2028-12-31', INTERVAL 1 DAY) s (d)
    UNION
    SELECT end_time::DATE FROM production_batch WHERE end_time IS NOT NULL
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_id,
       full_date,
       year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter,
       month(full_date)::INT AS month_number,
       monthname(full_date) AS month_name,
       week(full_date)::INT AS week_number,
       day(full_date)::INT AS day_of_month,
       isodow(full_date)::INT AS day_of_week,
       dayname(full_date) AS day_name,
       CASE WHEN isodow(full_date) > 5 THEN 'Y' ELSE 'N' END AS is_weekend,
       'N' AS is_holiday
FROM calendar
