SELECT industry, sum(total_exposure) AS total_exposure
FROM gold_customer_360
WHERE total_exposure > 0 AND industry IS NOT NULL
GROUP BY industry
