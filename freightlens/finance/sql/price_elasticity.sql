-- Shipments per dollar of mean price, by region lane and service level.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
)
SELECT
    origin_region,
    destination_region,
    service_level,
    count(*) AS shipment_count,
    avg(price) AS avg_price,
    count(*) / nullif(avg(price), 0) AS elasticity
FROM kept
GROUP BY origin_region, destination_region, service_level
