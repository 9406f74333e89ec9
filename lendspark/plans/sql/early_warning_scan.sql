SELECT
    application_id, customer_id, business_name, industry, loan_amount, loan_product,
    payment_health_score, late_payment_count, repayment_ratio, risk_tier, severity
FROM graded_loans
WHERE severity IS NOT NULL
