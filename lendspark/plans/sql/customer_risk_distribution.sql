SELECT customer_risk_category, count(*) AS customer_count
FROM gold_customer_360
WHERE customer_risk_category <> 'No Loan History'
GROUP BY ALL
