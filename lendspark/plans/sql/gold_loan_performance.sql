-- Approved loans with their payments. Ratios divide whole cents, so that halves round exactly.
WITH per_type AS (
    SELECT loan_id, transaction_type, sum(amount) AS total, count(*) AS postings
    FROM silver_transactions
    GROUP BY ALL
)
SELECT
    application_id, customer_id, loan_product, loan_amount, loan_term_months, interest_rate,
    risk_tier, credit_score, application_date, decision_date,
    coalesce(repayments.total, 0) AS total_repaid,
    coalesce(interest.total, 0) AS total_interest_paid,
    coalesce(fees.total, 0) AS total_late_fees,
    coalesce(fees.postings, 0) AS late_payment_count,
    coalesce(repayments.postings, 0) AS repayment_count,
    (
        SELECT max(transaction_date) FROM silver_transactions WHERE loan_id = application_id
    ) AS last_payment_date,
    round(
        (total_repaid * 1000000)::HUGEINT / nullif(loan_amount * 100, 0)::HUGEINT
    ) / 100 + 0 AS repayment_ratio,
    greatest(
        100 - 10 * late_payment_count
        - if((total_repaid * 500)::HUGEINT / nullif(loan_amount * 100, 0)::HUGEINT < 1, 20, 0),
        0
    )::INT AS payment_health_score
FROM silver_loan_applications
LEFT JOIN per_type AS repayments
    ON repayments.loan_id = application_id AND repayments.transaction_type = 'Repayment'
LEFT JOIN per_type AS interest
    ON interest.loan_id = application_id AND interest.transaction_type = 'Interest'
LEFT JOIN per_type AS fees
    ON fees.loan_id = application_id AND fees.transaction_type = 'Late Fee'
WHERE status = 'Approved'
