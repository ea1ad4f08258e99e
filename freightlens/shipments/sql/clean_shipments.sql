-- The last version of each shipment, with its missing basics filled.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
)
SELECT
    shipment_id,
    record_id,
    coalesce(customer_id, 'UNKNOWN') AS customer_id,
    service_level,
    coalesce(weight, 0) AS weight,
    coalesce(dimensions, '0x0x0') AS dimensions,
    coalesce(shipment_date, TIMESTAMPTZ '2025-03-03 00:00:00+00') AS shipment_date,
    delivery_date,
    revenue
FROM kept
