-- The number and size of insurance claims by type and root cause.
SELECT
    claim_type,
    root_cause,
    count(*) AS claim_count,
    avg(claim_amount) AS avg_amount,
    sum(claim_amount) AS total_amount
FROM incidents
WHERE claim_type IS NOT NULL
GROUP BY claim_type, root_cause
