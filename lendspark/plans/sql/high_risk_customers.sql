SELECT
    (row_number() OVER (ORDER BY total_exposure DESC, customer_id))::INT AS row_no,
    customer_id, business_name, industry, state, total_exposure, avg_payment_health
FROM gold_customer_360
WHERE avg_payment_health < 50
QUALIFY row_no <= 10
