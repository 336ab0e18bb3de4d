-- The state of each batch according to the status log alone.
SELECT batch_id,
       last(status_code ORDER BY event_id) AS status_code,
       max(event_id) AS last_event_id,
       first(event_ts ORDER BY event_id) FILTER (status_code = 'STARTED') AS start_time,
       last(event_ts ORDER BY event_id) FILTER (status_code IN ('COMPLETED', 'ABORTED')) AS end_time,
       count(*) AS event_count
FROM batch_status_event
GROUP BY batch_id
