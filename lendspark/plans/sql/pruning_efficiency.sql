WITH scans AS (
    SELECT *, 1000 * partitions_scanned / partitions_total AS per_mille
    FROM recent_successes
    WHERE partitions_total > 0
)
SELECT
    (row_number() OVER (ORDER BY round(per_mille) DESC NULLS LAST, query_id))::INT AS row_no,
    query_id,
    partitions_scanned,
    partitions_total,
    round(per_mille) / 10 AS scan_pct,
    CASE
        WHEN per_mille <= 200 THEN 'EXCELLENT pruning'
        WHEN per_mille <= 500 THEN 'GOOD pruning'
        WHEN per_mille <= 800 THEN 'MODERATE - consider clustering'
        ELSE 'FULL SCAN - needs optimization'
    END AS pruning_assessment,
    round(100 * bytes_scanned / 1048576) / 100 AS mb_scanned,
    query_text[1:60] AS query_preview
FROM scans
QUALIFY row_no <= 15
