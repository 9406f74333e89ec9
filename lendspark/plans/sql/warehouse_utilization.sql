WITH ran AS (
    SELECT
        date_trunc('hour', start_time) AS hour,
        warehouse_name,
        count(*) AS statements,
        sum(execution_time) AS milliseconds
    FROM query_history
    GROUP BY ALL
),
billed AS (
    SELECT date_trunc('hour', start_time) AS hour, warehouse_name, sum(credits_used) AS credits
    FROM metering_history
    GROUP BY ALL
)
SELECT
    hour,
    warehouse_name,
    coalesce(statements, 0) AS query_count,
    coalesce(milliseconds, 0)::BIGINT AS execution_ms,
    coalesce(credits, 0) AS credits_used,
    credits_used / statements AS credits_per_query,
    credits_used > 0 AND query_count = 0 AS is_idle
FROM ran
FULL JOIN billed USING (hour, warehouse_name)
WHERE hour >= TIMESTAMP '2024-06-29' AND warehouse_name IS NOT NULL
