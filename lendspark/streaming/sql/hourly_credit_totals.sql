-- Credit use per hour and warehouse over all readings.
SELECT
    date_trunc('hour', start_time) AS hour,
    warehouse_name,
    sum(credits_used)::DECIMAL(38, 4) AS credits_used,
    count(*) AS reading_count
FROM metering_history
GROUP BY ALL
