-- Risk factors, incident and claim history and the incident label per shipment.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
)
SELECT
    shipment_id,
    declared_value / nullif(weight, 0) AS value_density,
    (fragile IS TRUE)::INT AS fragility_risk,
    ((declared_value > 1000) IS TRUE)::INT AS high_value_risk,
    CASE
        WHEN weather_condition IN ('storm', 'snow') THEN 1
        WHEN weather_condition = 'rain' THEN 0.5
        ELSE 0
    END::DOUBLE AS weather_risk,
    EXISTS (FROM incidents WHERE incidents.shipment_id = kept.shipment_id)::INT AS had_incident,
    (
        SELECT count(*) FROM incidents
        WHERE incidents.origin_region = kept.origin_region
            AND incidents.destination_region = kept.destination_region
    ) AS historical_incidents,
    (
        SELECT count(claim_type) FROM incidents WHERE incidents.route_id = kept.route_id
    ) AS historical_claims
FROM kept
