-- Each machine's downtime reasons, ranked by lost minutes.
-- uses: downtime_fact
SELECT *,
       total_min::DOUBLE / event_count AS mean_min,
       coalesce(100 * total_min::DOUBLE / nullif(sum(total_min) OVER (PARTITION BY machine_id), 0), 0)
           AS pct_of_machine,
       row_number() OVER (PARTITION BY machine_id ORDER BY total_min DESC, reason_code)::INT AS rank_no
FROM (
    SELECT machine_id, reason_code, is_planned, count(*) AS event_count, sum(duration_min)::DECIMAL(18, 2) AS total_min
    FROM downtime_fact
    GROUP BY ALL
)
