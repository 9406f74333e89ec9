SELECT
    risk_tier,
    count(*) AS application_count,
    round(sum(credit_score) / count(credit_score))::INT AS avg_credit_score
FROM silver_loan_applications
WHERE risk_tier IS NOT NULL
GROUP BY ALL
