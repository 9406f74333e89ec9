SELECT
    dimension,
    segment,
    count(*) AS book_loans,
    count(severity) AS flagged_loans,
    (flagged_loans / nullif((SELECT count(severity) FROM graded_loans), 0))
    / (book_loans / (SELECT count(*) FROM graded_loans)) AS lift
FROM (
    SELECT
        severity,
        unnest(['industry', 'loan_product', 'risk_tier', 'application_year']) AS dimension,
        unnest([industry, loan_product, risk_tier, year(application_date)::VARCHAR]) AS segment
    FROM graded_loans
)
GROUP BY dimension, segment
