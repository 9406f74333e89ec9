SELECT *
FROM dashboard_monthly_trend
WHERE application_month IS NOT NULL
ORDER BY application_month DESC
LIMIT 12
