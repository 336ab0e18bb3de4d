-- The sensor metrics with their station, normal range and critical threshold.
SELECT *
FROM (VALUES
    (1, 'temperature_c', 'celsius', 1, 25, 70, 80),
    (2, 'machine_state_num', 'binary', NULL, 0, 1, NULL),
    (3, 'cycle_count', 'count', 2, 0, 900, NULL),
    (4, 'vibration_g', 'g-force', 2, 0, 3, 5),
    (5, 'current_a', 'ampere', 3, 0, 50, 60),
    (6, 'voltage_v', 'volt', 3, 220, 240, 250)
) metrics (metric_id, metric_name, unit, station, normal_min, normal_max, critical_threshold)
