SELECT
    state,
    revenue_band,
    count(DISTINCT customer_id) FILTER (total_loans > 0) AS total_active_customers,
    sum(total_exposure) AS total_exposure,
    avg(avg_payment_health) AS avg_customer_health
FROM gold_customer_360
GROUP BY state, revenue_band
