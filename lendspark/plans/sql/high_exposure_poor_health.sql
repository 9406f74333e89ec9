SELECT
    customer_id, business_name, industry, state, total_loans, total_exposure, avg_payment_health,
    total_late_payments
FROM gold_customer_360
WHERE avg_payment_health < 50 AND total_exposure > 1000000
