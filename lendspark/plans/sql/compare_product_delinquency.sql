SELECT
    count(*) FILTER (loan_product = 'Term Loan') AS loans_a,
    count(*) FILTER (loan_product = 'Term Loan' AND late_payment_count > 0) AS delinquent_a,
    round(1000 * delinquent_a / nullif(loans_a, 0)) / 10 AS rate_a,
    count(*) FILTER (loan_product = 'Line of Credit') AS loans_b,
    count(*) FILTER (loan_product = 'Line of Credit' AND late_payment_count > 0) AS delinquent_b,
    round(1000 * delinquent_b / nullif(loans_b, 0)) / 10 AS rate_b,
    round(
        1000 * (delinquent_a * loans_b - delinquent_b * loans_a) / nullif(loans_a * loans_b, 0)
    ) / 10 AS rate_gap
FROM gold_loan_performance
