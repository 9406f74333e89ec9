SELECT
    month(application_date)::INT AS calendar_month,
    count(*) AS application_count,
    100 * count(*) / (SELECT count(*) FROM raw_loan_applications) AS share_pct
FROM raw_loan_applications
GROUP BY calendar_month
