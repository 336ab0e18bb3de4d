-- The batch table with the status log applied.
-- uses: logged_batch_states
SELECT batch_id,
       coalesce(logged.status_code, 'CREATED') AS status_code,
       coalesce(booked.start_time, logged.start_time) AS start_time,
       coalesce(logged.end_time, booked.end_time) AS end_time,
       coalesce(logged.event_count, 0) AS event_count
FROM production_batch booked
LEFT JOIN logged_batch_states logged USING (batch_id)
