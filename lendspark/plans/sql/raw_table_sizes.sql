-- The number of rows in each raw table.
SELECT 'raw_customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_loan_applications', count(*) FROM raw_loan_applications
UNION ALL SELECT 'raw_risk_assessments', count(*) FROM raw_risk_assessments
UNION ALL SELECT 'raw_transactions', count(*) FROM raw_transactions
