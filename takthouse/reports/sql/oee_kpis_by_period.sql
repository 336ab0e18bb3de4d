-- The means of OEE and its factors in each period.
-- uses: report_periods, oee_daily
SELECT period_name, start_date_id,
       count(oee) AS group_count,
       100 * avg(oee) AS oee_pct,
       100 * avg(availability) AS availability_pct,
       100 * avg(performance) AS performance_pct,
       100 * avg(quality) AS quality_pct
FROM report_periods
LEFT JOIN oee_daily ON date_id >= start_date_id
GROUP BY ALL
