-- Each series' windows and samples per day against those due.
-- uses: known_windows
WITH due AS (
    SELECT machine_code, metric_name,
           unnest(generate_series(min(window_start), max(window_start), INTERVAL 15 MINUTE)) AS window_start
    FROM known_windows
    GROUP BY machine_code, metric_name
)
SELECT machine_code, metric_name,
       window_start::DATE AS reading_date,
       count(*) AS windows_due,
       count(w.sample_count) AS windows_seen,
       count(*) FILTER (w.sample_count < 15) AS windows_short,
       coalesce(sum(w.sample_count), 0)::BIGINT AS sample_count,
       coalesce(sum(w.sample_count), 0)::DOUBLE / (15 * count(*)) AS completeness
FROM due
LEFT JOIN known_windows w USING (machine_code, metric_name, window_start)
GROUP BY ALL
