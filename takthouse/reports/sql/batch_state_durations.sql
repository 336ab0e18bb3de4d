-- The minutes that each batch spent in each state.
WITH lasting AS (
    SELECT *, epoch(lead(event_ts) OVER (PARTITION BY batch_id ORDER BY event_ts) - event_ts) / 60 AS spent
    FROM batch_status_event
)
SELECT batch_id,
       coalesce(sum(spent) FILTER (status_code = 'CREATED'), 0) AS waiting_min,
       coalesce(sum(spent) FILTER (status_code IN ('STARTED', 'RESUMED')), 0) AS running_min,
       coalesce(sum(spent) FILTER (status_code = 'PAUSED'), 0) AS paused_min,
       coalesce(sum(spent) FILTER (status_code = 'HELD'), 0) AS held_min,
       coalesce(sum(spent) FILTER (status_code NOT IN ('CREATED', 'STARTED', 'RESUMED', 'PAUSED', 'HELD')), 0)
           AS other_min,
       count(*) FILTER (status_code IN ('PAUSED', 'HELD')) AS stop_count
FROM lasting
GROUP BY batch_id
