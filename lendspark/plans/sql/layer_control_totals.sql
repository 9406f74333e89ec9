-- The number of rows and one sum for each derived table.
SELECT table_name, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'silver_customers', count(*), sum(annual_revenue) FROM silver_customers
    UNION ALL
    SELECT 'silver_loan_applications', count(*), sum(loan_amount) FROM silver_loan_applications
    UNION ALL
    SELECT 'silver_transactions', count(*), sum(amount) FROM silver_transactions
    UNION ALL
    SELECT 'gold_loan_performance', count(*), sum(total_repaid) FROM gold_loan_performance
    UNION ALL
    SELECT 'gold_customer_360', count(*), sum(total_exposure) FROM gold_customer_360
    UNION ALL
    SELECT 'gold_portfolio_summary', count(*), sum(total_loan_amount) FROM gold_portfolio_summary
) AS totals (table_name, row_count, total)
