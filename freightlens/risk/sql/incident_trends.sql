-- Frequency, severity and cost of incidents by type and region.
SELECT
    incident_type,
    region,
    count(*) AS incident_count,
    avg(severity) AS avg_severity,
    sum(cost) AS total_cost
FROM incidents
GROUP BY incident_type, region
