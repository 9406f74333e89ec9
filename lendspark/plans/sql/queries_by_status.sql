SELECT
    execution_status,
    count(*) AS query_count,
    round(avg(total_elapsed_time) / 10) / 100 AS avg_duration_sec,
    round(10 * sum(bytes_scanned) / 1048576) / 10 AS total_mb_scanned
FROM recent_statements
GROUP BY ALL
