-- Every cleaned customer with the totals and means of its loans.
SELECT
    profile.* EXCLUDE (abn, registration_date, created_at),
    count(loan.customer_id) AS total_loans,
    coalesce(sum(loan.loan_amount), 0) AS total_exposure,
    coalesce(sum(loan.total_repaid), 0) AS total_repaid,
    avg(loan.credit_score) AS avg_credit_score,
    avg(loan.payment_health_score) AS avg_payment_health,
    coalesce(sum(loan.late_payment_count), 0)::BIGINT AS total_late_payments,
    max(loan.last_payment_date) AS last_activity_date,
    avg(loan.interest_rate) AS avg_interest_rate,
    CASE
        WHEN avg(loan.payment_health_score) >= 80 THEN 'Low Risk'
        WHEN avg(loan.payment_health_score) >= 50 THEN 'Medium Risk'
        WHEN count(loan.customer_id) > 0 THEN 'High Risk'
        ELSE 'No Loan History'
    END AS customer_risk_category
FROM silver_customers AS profile
LEFT JOIN gold_loan_performance AS loan ON loan.customer_id = profile.customer_id
GROUP BY ALL
