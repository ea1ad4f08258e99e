-- Issue counts of the standard checks on the raw shipments.
SELECT 'null_check' AS check_type, 'shipment_id' AS check_parameter, count(*) AS issue_count
FROM shipments WHERE shipment_id IS NULL
UNION ALL
SELECT 'null_check', 'customer_id', count(*) FROM shipments WHERE customer_id IS NULL
UNION ALL
SELECT 'null_check', 'weight', count(*) FROM shipments WHERE weight IS NULL
UNION ALL
SELECT 'null_check', 'shipment_date', count(*) FROM shipments WHERE shipment_date IS NULL
UNION ALL
SELECT 'value_range', 'weight', count(*) FROM shipments WHERE weight < 0 OR weight > 1000
UNION ALL
SELECT 'value_range', 'distance_miles', count(*)
FROM shipments WHERE distance_miles < 0 OR distance_miles > 10000
UNION ALL
SELECT 'duplicate_check', 'shipment_id', count(*) - count(DISTINCT shipment_id) FROM shipments
UNION ALL
SELECT 'delivery_consistency', 'delivery_date', count(*)
FROM shipments WHERE delivery_date < shipment_date
