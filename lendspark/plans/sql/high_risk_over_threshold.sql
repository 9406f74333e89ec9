SELECT count(*) AS customer_count FROM high_exposure_poor_health
