-- Each customer's latest version with a business number of 11 characters.
SELECT
    * REPLACE (upper(trim(state, ' ')) AS state),
    CASE
        WHEN annual_revenue < 500000 THEN 'Micro'
        WHEN annual_revenue < 2000000 THEN 'Small'
        WHEN annual_revenue < 10000000 THEN 'Medium'
        ELSE 'Large'
    END AS revenue_band,
    CASE
        WHEN employees < 5 THEN '1-4'
        WHEN employees < 20 THEN '5-19'
        WHEN employees < 100 THEN '20-99'
        ELSE '100+'
    END AS employee_band
FROM (
    SELECT DISTINCT ON (customer_id) *
    FROM raw_customers
    WHERE length(abn) = 11
    ORDER BY customer_id, created_at DESC NULLS LAST, COLUMNS(*) NULLS LAST
)
