SELECT
    industry,
    count(*) AS application_count,
    count(credit_score) AS scored_count,
    avg(credit_score) AS avg_credit_score,
    min(credit_score) AS min_credit_score,
    max(credit_score) AS max_credit_score
FROM silver_loan_applications
JOIN silver_customers USING (customer_id)
GROUP BY ALL
