SELECT
    loan_product,
    risk_tier,
    sum(loan_amount) AS total_portfolio_value,
    avg(loan_amount) AS avg_loan_size,
    count(application_id) AS total_loans,
    100 * count(*) FILTER (late_payment_count > 0) / nullif(total_loans, 0)
        AS overall_delinquency_rate,
    avg(payment_health_score) AS avg_payment_health,
    avg(repayment_ratio) AS avg_repayment_ratio
FROM gold_loan_performance
GROUP BY loan_product, risk_tier
