SELECT
    application_month,
    loan_product,
    sum(total_applications)::BIGINT AS total_applications,
    sum(total_approvals)::BIGINT AS total_approvals,
    avg(approval_rate) AS avg_approval_rate,
    sum(total_loan_amount) AS total_loan_volume
FROM gold_portfolio_summary
GROUP BY application_month, loan_product
