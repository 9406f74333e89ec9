SELECT request_id, recommendation, advised_tier, factors, missing_inputs
FROM advised_proposals
WHERE request_id IS NOT NULL
