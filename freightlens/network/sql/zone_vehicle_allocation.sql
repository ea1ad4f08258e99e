-- A vehicle type and fleet size for each destination city.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
)
SELECT
    trim(string_split(destination_address, ',')[1], ' ') AS destination_city,
    count(*) AS shipment_count,
    avg(coalesce(weight, 0)) AS avg_weight,
    avg(length * width * height / 1728) AS avg_volume,
    CASE
        WHEN avg_weight <= 1400 AND avg_volume <= 350 THEN 'Small Van'
        WHEN avg_weight <= 7000 AND avg_volume <= 1400 THEN 'Medium Truck'
        WHEN avg_weight <= 17500 AND avg_volume <= 3500 THEN 'Large Truck'
        ELSE 'Trailer'
    END AS recommended_vehicle,
    greatest(1, round_even(shipment_count / CASE recommended_vehicle
        WHEN 'Small Van' THEN 50 WHEN 'Medium Truck' THEN 30 WHEN 'Large Truck' THEN 20 ELSE 10
    END, 0))::BIGINT AS vehicles_needed
FROM kept
GROUP BY destination_city
