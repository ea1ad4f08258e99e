-- How full each vehicle type runs.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
)
SELECT
    vehicle_type,
    count(*) AS trips_count,
    avg(coalesce(weight, 0) / nullif(vehicle_max_weight, 0)) AS avg_weight_utilization,
    avg(length * width * height / 1728 / nullif(vehicle_max_volume, 0)) AS avg_volume_utilization
FROM kept
GROUP BY vehicle_type
