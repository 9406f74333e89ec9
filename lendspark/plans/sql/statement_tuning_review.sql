-- Successful statements by pattern, with their time, symptoms and means around 30 June 2024.
WITH runs AS (
    SELECT
        *,
        query_text
            .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            .regexp_replace('[\x20\x09-\x0D]+', ' ', 'g')
            .trim(' ')
            .regexp_replace('[0-9]+', '?', 'g')
            .regexp_replace('\?(, \?)+', '?', 'g') AS pattern,
        total_elapsed_time / 1000 AS seconds,
        start_time < TIMESTAMP '2024-06-30' AS is_before,
        (
            SELECT count(*) FROM query_insights
            WHERE is_opportunity AND query_id = query_history.query_id
        ) AS findings
    FROM query_history
    WHERE execution_status = 'SUCCESS'
)
SELECT
    pattern,
    count(*) AS runs,
    sum(seconds) AS total_seconds,
    sum(findings) AS opportunities,
    count(*) FILTER (
        partitions_total > 0 AND partitions_scanned::HUGEINT * 5 > partitions_total::HUGEINT * 4
    ) AS unpruned_runs,
    count(*) FILTER (
        bytes_spilled_to_local_storage > 0 OR bytes_spilled_to_remote_storage > 0
    ) AS spilled_runs,
    count(*) FILTER (queued_overload_time > 0) AS queued_runs,
    count(*) FILTER (compilation_time > execution_time) AS compile_bound_runs,
    avg(seconds) FILTER (is_before) AS avg_seconds_before,
    avg(seconds) FILTER (NOT is_before) AS avg_seconds_after
FROM runs
GROUP BY pattern
