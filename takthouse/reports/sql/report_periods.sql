-- The first day of each period, as of Wednesday 2024-03-13.
SELECT *
FROM (VALUES ('Today', 20240313), ('This week', 20240311), ('Last 7 days', 20240306), ('Last 30 days', 20240212))
    periods (period_name, start_date_id)
