SELECT
    query_type,
    count(*) AS query_count,
    round(avg(total_elapsed_time) / 10) / 100 AS avg_duration_sec,
    round(max(total_elapsed_time) / 10) / 100 AS max_duration_sec
FROM recent_successes
GROUP BY ALL
