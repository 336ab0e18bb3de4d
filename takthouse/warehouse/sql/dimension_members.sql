-- The members of the three synced dimensions, without the surrogate keys, whose values are free.
SELECT 'line' AS dimension, line_id AS src_id, name AS member_name, 'Y' AS is_active, NULL::BIGINT AS parent_src_id
FROM production_line
UNION ALL
SELECT 'battery_model', model_id, name, is_active, NULL FROM battery_model
UNION ALL
SELECT 'machine', machine_id, machine_code, 'Y', line_id FROM machine JOIN production_line USING (line_id)
