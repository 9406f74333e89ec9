SELECT
    industry,
    count(*) AS transaction_count,
    count(*) FILTER (transaction_type = 'Late Fee') AS late_fee_count,
    100 * late_fee_count / transaction_count AS late_fee_pct
FROM silver_transactions
JOIN silver_customers USING (customer_id)
GROUP BY industry
