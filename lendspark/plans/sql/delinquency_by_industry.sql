SELECT
    industry,
    count(*) AS total_loans,
    count(*) FILTER (late_payment_count > 0) AS delinquent_loans,
    round(1000 * delinquent_loans / total_loans) / 10 AS delinquency_rate
FROM gold_loan_performance
JOIN silver_customers USING (customer_id)
GROUP BY industry
