-- The batch table as the change feed leaves it. A statement that uses this reads it in place of the raw table.
SELECT * FROM production_batch_change QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY change_id DESC) = 1
