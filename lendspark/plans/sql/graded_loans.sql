-- Every loan with its early-warning severity, which is null if it shows no signal.
SELECT
    *,
    CASE
        WHEN payment_health_score < 30 OR late_payment_count >= 5 OR repayment_ratio < 10
            THEN 'Critical'
        WHEN payment_health_score BETWEEN 30 AND 50 OR late_payment_count IN (3, 4)
            OR repayment_ratio < 30
            THEN 'Warning'
        WHEN payment_health_score BETWEEN 50 AND 65 OR late_payment_count IN (1, 2)
            OR (risk_tier IN ('High', 'Very High') AND loan_amount > avg(loan_amount) OVER ())
            THEN 'Watch'
    END AS severity
FROM loans_with_borrower
