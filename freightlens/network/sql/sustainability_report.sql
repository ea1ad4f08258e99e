-- The measures that would cut the most CO2.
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
(
    SELECT
        'route_optimization' AS type,
        origin_region,
        destination_region,
        NULL::VARCHAR AS vehicle_type,
        'High' AS priority,
        0.15 * sum(co2) AS saving_kg
    FROM emissions
    GROUP BY origin_region, destination_region
    ORDER BY sum(co2) DESC NULLS LAST, origin_region NULLS LAST, destination_region NULLS LAST
    LIMIT 10
)
UNION ALL
(
    SELECT 'vehicle_upgrade', NULL, NULL, vehicle_type, 'Medium', 0.1 * avg(co2) * count(*)
    FROM emissions
    GROUP BY vehicle_type
    ORDER BY avg(co2) DESC NULLS LAST, vehicle_type NULLS LAST
    LIMIT 3
)
UNION ALL
SELECT 'mode_shift', NULL, NULL, NULL, 'High', sum(saving) FROM emissions
