-- The metrics on offer for each machine, and whether it has sent any.
-- uses: sensor_points, metric_catalogue
SELECT m.machine_code, c.metric_id, c.metric_name, c.unit,
       c.station IS NULL AS is_shared,
       EXISTS (SELECT 1 FROM sensor_points p WHERE p.machine_code = m.machine_code AND p.metric_name = c.metric_name)
           AS has_data
FROM machine m
JOIN metric_catalogue c ON c.station IS NULL OR c.station = m.sequence_position
