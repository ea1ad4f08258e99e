-- Modelled cost by service level, by vehicle type and by city lane.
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
placed AS (
    SELECT
        *,
        trim(string_split(origin_address, ',')[1], ' ') AS origin_city,
        trim(string_split(destination_address, ',')[1], ' ') AS destination_city
    FROM costed
)
SELECT
    CASE
        WHEN grouping(service_level) = 0 THEN 'service_level'
        WHEN grouping(vehicle_type) = 0 THEN 'vehicle_type'
        ELSE 'lane'
    END AS section,
    service_level,
    vehicle_type,
    origin_city,
    destination_city,
    count(*) AS shipment_count,
    sum(charge) AS total_cost,
    avg(charge) AS avg_cost,
    avg(distance_miles) AS avg_distance,
    avg(coalesce(weight, 0) / nullif(vehicle_max_weight, 0)) AS avg_utilization
FROM placed
GROUP BY GROUPING SETS ((service_level), (vehicle_type), (origin_city, destination_city))
