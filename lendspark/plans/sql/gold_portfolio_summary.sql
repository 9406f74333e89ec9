-- Applications by month, industry, state and product.
SELECT
    application_month, industry, state, loan_product,
    count(*) AS total_applications,
    count(*) FILTER (status = 'Approved') AS total_approvals,
    sum(loan_amount) AS total_loan_amount,
    (round(sum(loan_amount * 100)::HUGEINT / count(loan_amount)) / 100)::DECIMAL(15, 2)
        AS avg_loan_amount,
    round(sum(credit_score) / count(credit_score))::INT AS avg_credit_score,
    round(10 * sum(days_to_decision) / count(days_to_decision)) / 10 + 0 AS avg_days_to_decision,
    count(DISTINCT customer_id) AS unique_customers,
    round(1000 * sum(is_approved) / count(*)) / 10 AS approval_rate
FROM silver_loan_applications
LEFT JOIN silver_customers USING (customer_id)
GROUP BY ALL
