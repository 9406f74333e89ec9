-- Applications that were not withdrawn, once per assessment.
SELECT
    *,
    (decision_date - application_date)::INT AS days_to_decision,
    date_trunc('month', application_date)::DATE AS application_month,
    (status = 'Approved')::INT AS is_approved
FROM raw_loan_applications
LEFT JOIN (
    SELECT * EXCLUDE (assessment_id, assessment_date, assessor_id, created_at)
    FROM raw_risk_assessments
) USING (application_id)
WHERE status <> 'Withdrawn'
