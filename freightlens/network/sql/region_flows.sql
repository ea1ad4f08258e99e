-- The volume, mean distance and total weight of every region lane.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
)
SELECT
    origin_region,
    destination_region,
    count(*) AS shipment_count,
    avg(distance_miles) AS avg_distance,
    sum(coalesce(weight, 0)) AS total_weight
FROM kept
GROUP BY origin_region, destination_region
