SELECT industry, count(*) AS customer_count FROM silver_customers GROUP BY ALL
