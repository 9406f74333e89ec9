SELECT
    model_version,
    count(*) AS assessment_count,
    avg(credit_score) AS avg_credit_score,
    count(*) FILTER (risk_tier = 'Low') AS low_count,
    count(*) FILTER (risk_tier = 'Medium') AS medium_count,
    count(*) FILTER (risk_tier = 'High') AS high_count,
    count(*) FILTER (risk_tier = 'Very High') AS very_high_count,
    assessment_count - low_count - medium_count - high_count - very_high_count AS other_count
FROM raw_risk_assessments
GROUP BY model_version
