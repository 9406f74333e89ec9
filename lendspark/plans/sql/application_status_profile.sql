SELECT
    status,
    count(*) AS application_count,
    (round(sum(loan_amount * 100)::HUGEINT / count(loan_amount)) / 100)::DECIMAL(15, 2)
        AS avg_loan_amount,
    round(sum(credit_score) / count(credit_score))::INT AS avg_credit_score
FROM silver_loan_applications
GROUP BY ALL
