SELECT application_id, credit_score, recommendation, advised_tier, factors, missing_inputs
FROM advised_proposals
WHERE request_id IS NULL
