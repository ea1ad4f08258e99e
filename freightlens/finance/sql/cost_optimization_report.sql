-- Total cost by component, and the possible savings.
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
),
flagged AS (
    SELECT
        *,
        (service_cost > 0 AND epoch(delivery_date) < epoch(promised_delivery_date) + 7200) IS TRUE
            AS can_downgrade,
        (
            coalesce(weight, 0) / nullif(vehicle_max_weight, 0) < 0.5
            OR length * width * height / 1728 / nullif(vehicle_max_volume, 0) < 0.5
        ) IS TRUE AS is_underutilized
    FROM costed
)
SELECT
    count(*) AS shipment_count,
    sum(charge) AS current_total_cost,
    avg(charge) AS avg_cost_per_shipment,
    sum(base_cost) AS base_cost,
    sum(distance_cost) AS distance_cost,
    sum(weight_cost) AS weight_cost,
    sum(flagged.service_cost) AS service_cost,
    sum(weather_cost) AS weather_cost,
    count(*) FILTER (can_downgrade) AS service_downgrade_opportunities,
    count(*) FILTER (is_underutilized) AS vehicle_optimization_opportunities,
    coalesce(sum(flagged.service_cost) FILTER (can_downgrade), 0)
        + 0.15 * coalesce(sum(charge) FILTER (is_underutilized), 0) AS potential_savings,
    100 * potential_savings / nullif(current_total_cost, 0) AS savings_percentage
FROM flagged
