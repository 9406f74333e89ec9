SELECT hour, warehouse_name, credits_used, reading_count AS queries_run
FROM hourly_credit_totals
WHERE hour >= TIMESTAMP '2024-06-29'
