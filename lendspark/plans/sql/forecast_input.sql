SELECT application_month::TIMESTAMP AS month, count(*)::DOUBLE AS total_applications
FROM silver_loan_applications
WHERE application_month IS NOT NULL
GROUP BY ALL
