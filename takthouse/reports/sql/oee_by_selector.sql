-- The means of OEE and its factors for each choice of line and shift.
-- uses: oee_daily
SELECT line_choice, shift_choice,
       count(oee) AS group_count,
       100 * avg(oee) AS oee_pct,
       100 * avg(availability) AS availability_pct,
       100 * avg(performance) AS performance_pct,
       100 * avg(quality) AS quality_pct
FROM oee_daily,
     unnest([line_id::VARCHAR, 'All']) l (line_choice),
     unnest([CASE shift_id WHEN 1 THEN 'DAY' ELSE 'NIGHT' END, 'All']) s (shift_choice)
GROUP BY ALL
