SELECT
    (row_number() OVER (ORDER BY total_elapsed_time DESC NULLS LAST, query_id))::INT AS row_no,
    query_id,
    query_type,
    round(total_elapsed_time / 10) / 100 AS duration_sec,
    round(compilation_time / 10) / 100 AS compile_sec,
    round(execution_time / 10) / 100 AS exec_sec,
    round(100 * bytes_scanned / 1048576) / 100 AS mb_scanned,
    rows_produced,
    partitions_scanned,
    partitions_total,
    query_text[1:80] AS query_preview
FROM recent_successes
QUALIFY row_no <= 10
