-- Violations of the keys and relationships of the raw tables.
SELECT 'duplicate_customer_id' AS rule_name, count(customer_id) AS violations
FROM (SELECT customer_id FROM raw_customers GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_application_id', count(application_id)
FROM (SELECT application_id FROM raw_loan_applications GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_transaction_id', count(transaction_id)
FROM (SELECT transaction_id FROM raw_transactions GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'duplicate_assessment_id', count(assessment_id)
FROM (SELECT assessment_id FROM raw_risk_assessments GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'multiple_assessments', count(application_id)
FROM (SELECT application_id FROM raw_risk_assessments GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'missing_id', count(*) - count(id)
FROM (
    SELECT customer_id AS id FROM raw_customers
    UNION ALL SELECT application_id FROM raw_loan_applications
    UNION ALL SELECT assessment_id FROM raw_risk_assessments
    UNION ALL SELECT transaction_id FROM raw_transactions
)
UNION ALL
SELECT 'application_without_customer', count(*)
FROM raw_loan_applications ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'transaction_without_customer', count(*)
FROM raw_transactions ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'application_of_rejected_customer', count(*)
FROM raw_loan_applications
SEMI JOIN raw_customers USING (customer_id)
ANTI JOIN silver_customers USING (customer_id)
UNION ALL
SELECT 'application_without_assessment', count(*)
FROM raw_loan_applications ANTI JOIN raw_risk_assessments USING (application_id)
UNION ALL
SELECT 'assessment_without_application', count(*)
FROM raw_risk_assessments ANTI JOIN raw_loan_applications USING (application_id)
UNION ALL
SELECT 'transaction_without_application', count(*)
FROM raw_transactions ANTI JOIN raw_loan_applications ON application_id = loan_id
UNION ALL
SELECT 'transaction_on_unapproved_loan', count(*)
FROM raw_transactions
SEMI JOIN raw_loan_applications AS applied ON applied.application_id = loan_id
ANTI JOIN raw_loan_applications AS loan
    ON loan.application_id = loan_id AND loan.status = 'Approved'
