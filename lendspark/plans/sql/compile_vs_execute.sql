SELECT
    query_type,
    count(*) AS query_count,
    round(avg(compilation_time) / 10) / 100 AS avg_compile_sec,
    round(avg(execution_time) / 10) / 100 AS avg_exec_sec,
    round(avg(queued_overload_time) / 10) / 100 AS avg_queue_sec,
    round(
        1000 * sum(compilation_time) * count(*)
        / (sum(total_elapsed_time) * count(compilation_time))
    ) / 10 AS compile_pct
FROM recent_successes
WHERE total_elapsed_time > 0
GROUP BY ALL
