-- The points of registered machines and known metrics.
-- uses: sensor_points, metric_catalogue
SELECT p.*, m.machine_id, m.line_id, c.metric_id
FROM sensor_points p
JOIN machine m USING (machine_code)
JOIN metric_catalogue c USING (metric_name)
