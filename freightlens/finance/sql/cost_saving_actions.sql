-- Services to downgrade, vehicle types to fill and lanes to optimize.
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
services AS (
    SELECT
        'service_level' AS type,
        service_level,
        count(*) AS affected_shipments,
        avg(charge) AS avg_cost,
        avg(charge) - min(avg(charge)) OVER () AS impact,
        'Move ' || service_level || ' shipments that can wait to a cheaper service' AS action
    FROM costed
    GROUP BY service_level
    QUALIFY service_level IN ('Express', 'Priority')
),
vehicles AS (
    SELECT
        'vehicle_utilization' AS type,
        vehicle_type,
        count(*) AS affected_shipments,
        avg(charge) AS avg_cost,
        avg(coalesce(weight, 0) / nullif(vehicle_max_weight, 0)) AS impact,
        'Consolidate loads on ' || coalesce(vehicle_type, '(unknown)') || ' runs' AS action
    FROM costed
    GROUP BY vehicle_type
    HAVING impact < 0.6
),
lanes AS (
    SELECT
        'route_optimization' AS type,
        trim(string_split(origin_address, ',')[1], ' ') AS origin_city,
        trim(string_split(destination_address, ',')[1], ' ') AS destination_city,
        count(*) AS affected_shipments,
        avg(charge) AS avg_cost,
        sum(charge) AS impact,
        'Review the routing from ' || coalesce(origin_city, '(unknown)')
            || ' to ' || coalesce(destination_city, '(unknown)') AS action
    FROM costed
    GROUP BY origin_city, destination_city
    ORDER BY impact DESC NULLS LAST, origin_city NULLS LAST, destination_city NULLS LAST
    LIMIT 5
)
SELECT
    type,
    service_level,
    vehicle_type,
    origin_city,
    destination_city,
    affected_shipments,
    avg_cost,
    impact,
    action
FROM (FROM services UNION ALL BY NAME FROM vehicles UNION ALL BY NAME FROM lanes)
