-- The correlation of each sensor feature with the defect rate, per line.
-- uses: batch_features_own_line
WITH pairs AS (
    SELECT line_id, feature_name, x, CASE WHEN x IS NOT NULL THEN defect_rate_pct::DOUBLE END AS y
    FROM batch_features_own_line
    UNPIVOT INCLUDE NULLS (x FOR feature_name IN (
        temp_avg, temp_max, temp_std, vib_avg, vib_max, vib_std, cycle_avg,
        current_avg, current_max, voltage_avg, voltage_min, voltage_max
    ))
)
SELECT line_id, feature_name,
       count(x) AS n_rows,
       CASE WHEN max(x) - min(x) >= 1e-6 AND max(y) - min(y) >= 1e-6 THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
