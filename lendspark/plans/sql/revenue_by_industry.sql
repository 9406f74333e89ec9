SELECT
    industry,
    count(*) AS customer_count,
    avg(annual_revenue) AS avg_revenue,
    min(annual_revenue) AS min_revenue,
    max(annual_revenue) AS max_revenue
FROM silver_customers
GROUP BY ALL
