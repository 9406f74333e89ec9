SELECT
    loan_product,
    count(DISTINCT customer_id) AS total_active_customers,
    sum(total_exposure) AS total_exposure,
    avg(avg_payment_health) AS avg_customer_health
FROM (SELECT DISTINCT customer_id, loan_product FROM gold_loan_performance)
JOIN gold_customer_360 USING (customer_id)
GROUP BY loan_product
