-- Exact box-plot figures of modelled cost per service level.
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
boxed AS (
    SELECT
        service_level,
        charge,
        quantile_cont(charge, 0.25) OVER service AS q1,
        quantile_cont(charge, 0.5) OVER service AS median,
        quantile_cont(charge, 0.75) OVER service AS q3,
        charge BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6 AS inside
    FROM costed
    WHERE charge IS NOT NULL
    WINDOW service AS (PARTITION BY service_level)
)
SELECT
    service_level,
    count(*) AS shipment_count,
    q1,
    median,
    q3,
    min(charge) FILTER (inside) AS lower_whisker,
    max(charge) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM boxed
GROUP BY service_level, q1, median, q3
