-- Per foreign key, all rows and those that refer to nothing.
SELECT
    'tracking_events' AS fact_table,
    'shipment_id' AS fact_column,
    count(*) AS fact_rows,
    count(*) - count(*) FILTER (shipment_id IN (SELECT shipment_id FROM shipments)) AS orphan_rows
FROM tracking_events
UNION ALL
SELECT
    'feedback' AS fact_table,
    'shipment_id' AS fact_column,
    count(*) AS fact_rows,
    count(*) - count(*) FILTER (shipment_id IN (SELECT shipment_id FROM shipments)) AS orphan_rows
FROM feedback
UNION ALL
SELECT
    'incidents' AS fact_table,
    'shipment_id' AS fact_column,
    count(*) AS fact_rows,
    count(*) - count(*) FILTER (shipment_id IN (SELECT shipment_id FROM shipments)) AS orphan_rows
FROM incidents
UNION ALL
SELECT
    'tracking_events' AS fact_table,
    'location_id' AS fact_column,
    count(*) AS fact_rows,
    count(*) - count(*) FILTER (location_id IN (SELECT facility_id FROM facilities)) AS orphan_rows
FROM tracking_events
UNION ALL
SELECT
    'customer_contracts' AS fact_table,
    'customer_id' AS fact_column,
    count(*) AS fact_rows,
    count(*) - count(*) FILTER (customer_id IN (SELECT customer_id FROM shipments)) AS orphan_rows
FROM customer_contracts
