-- The twenty tables of a new warehouse and their rows.
SELECT table_name, split_part(table_name, '_', 1) AS layer,
       CASE table_name
           WHEN 'dim_date' THEN 1827
           WHEN 'dim_shift' THEN 2
           WHEN 'dim_metric' THEN 6
           WHEN 'dim_defect_type' THEN (SELECT count(*) FROM defect_type)
           ELSE 0
       END AS row_count
FROM unnest([
    'dim_date', 'dim_shift', 'dim_metric', 'dim_defect_type', 'dim_line', 'dim_battery_model', 'dim_machine',
    'fact_production', 'fact_quality', 'fact_defect', 'fact_downtime', 'fact_sensor',
    'stg_production_batch', 'stg_qc_record', 'stg_qc_defect', 'stg_downtime_event', 'stg_sensor_agg',
    'stg_line', 'stg_battery_model', 'stg_machine'
]) names (table_name)
