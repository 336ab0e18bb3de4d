-- The daily means of OEE and its factors.
-- uses: oee_daily
SELECT strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS full_date,
       count(oee) AS group_count,
       100 * avg(oee) AS oee_pct,
       100 * avg(availability) AS availability_pct,
       100 * avg(performance) AS performance_pct,
       100 * avg(quality) AS quality_pct
FROM oee_daily
GROUP BY date_id
