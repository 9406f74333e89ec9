SELECT
    * EXCLUDE (start_time, total_elapsed_time),
    round(total_elapsed_time / 10) / 100 AS duration_sec
FROM query_insights
WHERE start_time >= TIMESTAMP '2024-06-29'
