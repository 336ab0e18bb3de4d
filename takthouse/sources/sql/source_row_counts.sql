-- The number of rows in each raw table.
SELECT 'production_line' AS table_name, count(*) AS row_count FROM production_line
UNION ALL SELECT 'machine', count(*) FROM machine
UNION ALL SELECT 'battery_model', count(*) FROM battery_model
UNION ALL SELECT 'defect_type', count(*) FROM defect_type
UNION ALL SELECT 'event_reason', count(*) FROM event_reason
UNION ALL SELECT 'production_order', count(*) FROM production_order
UNION ALL SELECT 'production_batch', count(*) FROM production_batch
UNION ALL SELECT 'batch_status_event', count(*) FROM batch_status_event
UNION ALL SELECT 'qc_record', count(*) FROM qc_record
UNION ALL SELECT 'qc_defect', count(*) FROM qc_defect
UNION ALL SELECT 'downtime_event', count(*) FROM downtime_event
UNION ALL SELECT 'sensor_reading', count(*) FROM sensor_reading
