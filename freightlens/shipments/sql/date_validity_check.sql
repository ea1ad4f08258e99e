-- Missing and pre-1970 timestamps per column.
WITH stamps AS (
    SELECT 'shipments' AS table_name, 'shipment_date' AS column_name, shipment_date AS stamp
    FROM shipments
    UNION ALL SELECT 'shipments', 'delivery_date', delivery_date FROM shipments
    UNION ALL SELECT 'shipments', 'promised_delivery_date', promised_delivery_date FROM shipments
    UNION ALL SELECT 'tracking_events', 'event_timestamp', event_timestamp FROM tracking_events
    UNION ALL SELECT 'incidents', 'reported_at', reported_at FROM incidents
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (stamp IS NULL) AS null_count,
    count(*) FILTER (epoch(stamp) < 0) AS too_early_count,
    null_count + too_early_count AS invalid_count
FROM stamps
GROUP BY table_name, column_name
