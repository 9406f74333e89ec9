-- Row counts before and after cleaning.
SELECT
    label AS table_name,
    before.row_count AS raw_count,
    after.row_count AS silver_count,
    raw_count - silver_count AS filtered
FROM (
    VALUES
        ('Customers', 'customers'),
        ('Loan Applications', 'loan_applications'),
        ('Transactions', 'transactions')
) AS entities (label, entity)
JOIN raw_table_sizes AS before ON before.table_name = 'raw_' || entity
JOIN layer_control_totals AS after ON after.table_name = 'silver_' || entity
