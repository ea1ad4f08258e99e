-- Each shipment's profit and margin against its rate-card cost.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
costed AS (
    SELECT
        *,
        5::DOUBLE AS base_cost,
        0.15::DOUBLE * distance_miles AS distance_cost,
        CASE WHEN weight > 10 THEN 0.02::DOUBLE * (weight - 10) ELSE 0 END AS weight_cost,
        CASE service_level WHEN 'Express' THEN 10 WHEN 'Priority' THEN 5 ELSE 0 END::DOUBLE
            AS service_cost,
        CASE lower(weather_condition)
            WHEN 'rain' THEN 3 WHEN 'snow' THEN 7 WHEN 'fog' THEN 2 WHEN 'storm' THEN 10 ELSE 0
        END::DOUBLE AS weather_cost,
        base_cost + distance_cost + weight_cost + service_cost + weather_cost AS charge
    FROM kept
)
SELECT
    shipment_id,
    revenue,
    charge AS cost,
    revenue - charge AS profit,
    profit / nullif(revenue, 0) AS profit_margin
FROM costed
