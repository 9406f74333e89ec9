SELECT
    warehouse_size,
    count(*) AS total_queries,
    round(avg(total_elapsed_time) / 10) / 100 AS avg_duration_sec,
    round(max(total_elapsed_time) / 10) / 100 AS max_duration_sec,
    sum(bytes_spilled_to_local_storage)::BIGINT AS total_local_spill,
    sum(bytes_spilled_to_remote_storage)::BIGINT AS total_remote_spill,
    CASE
        WHEN total_remote_spill > 0 THEN 'SIZE UP - remote spilling detected'
        WHEN total_local_spill > 0 THEN 'CONSIDER sizing up - local spilling'
        WHEN max(total_elapsed_time) > 60000 THEN 'CONSIDER sizing up - queries > 60s'
        ELSE 'CURRENT SIZE OK'
    END AS sizing_recommendation
FROM recent_successes
GROUP BY warehouse_size
