WITH calendar AS (
    SELECT (latest - to_months(age::INT))::DATE AS month, age
    FROM (
        SELECT latest, unnest(range(13)) AS age
        FROM (SELECT max(application_month) AS latest FROM gold_portfolio_summary)
        WHERE latest IS NOT NULL
    )
),
figures AS (
    SELECT
        month,
        age,
        coalesce(total_applications, 0) AS applications,
        100 * total_approvals / total_applications AS approval_rate,
        (
            SELECT 100 * count(*) FILTER (late_payment_count > 0) / nullif(count(*), 0)
            FROM gold_loan_performance
            WHERE date_trunc('month', application_date) = month
        ) AS delinquency_rate
    FROM calendar
    LEFT JOIN dashboard_monthly_trend ON application_month = month
)
SELECT
    this.month AS application_month,
    this.applications,
    this.approval_rate,
    this.delinquency_rate,
    this.applications - before.applications AS applications_change,
    this.approval_rate - before.approval_rate AS approval_rate_change,
    this.delinquency_rate - before.delinquency_rate AS delinquency_rate_change,
    ['down', 'stable', 'up'][sign(applications_change) + 2] AS volume_direction,
    ['down', 'stable', 'up'][sign(approval_rate_change) + 2] AS approval_direction,
    ['down', 'stable', 'up'][sign(delinquency_rate_change) + 2] AS delinquency_direction
FROM figures AS this
JOIN figures AS before ON before.age = this.age + 1
