-- Emissions overall, by region lane and by vehicle type.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
factors (vehicle_type, emission_factor) AS (
    VALUES
        ('Small Van', 0.25::DOUBLE),
        ('Medium Truck', 0.18),
        ('Large Truck', 0.15),
        ('Trailer', 0.12),
        ('Air Freight', 0.6)
),
emissions AS (
    SELECT
        *,
        distance_miles * coalesce(weight, 0) / 2000 AS ton_miles,
        ton_miles * coalesce(emission_factor, 0.2) AS co2,
        (
            vehicle_type = 'Air Freight' AND distance_miles < 500
            OR vehicle_type IN ('Large Truck', 'Trailer') AND coalesce(weight, 0) < 1000
        ) AS shifts,
        ton_miles * CASE WHEN shifts THEN emission_factor - 0.18 ELSE 0 END AS saving
    FROM kept
    LEFT JOIN factors USING (vehicle_type)
)
SELECT
    CASE
        WHEN grouping(origin_region) = 0 THEN 'lane'
        WHEN grouping(vehicle_type) = 0 THEN 'vehicle_type'
        ELSE 'overall'
    END AS section,
    origin_region,
    destination_region,
    vehicle_type,
    count(*) AS shipment_count,
    sum(co2) AS total_emissions,
    avg(co2) AS avg_emissions_per_shipment,
    sum(saving) AS mode_shift_savings
FROM emissions
GROUP BY GROUPING SETS ((), (origin_region, destination_region), (vehicle_type))
