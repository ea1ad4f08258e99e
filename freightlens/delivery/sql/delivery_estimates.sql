-- The band of hours until each scanned shipment is delivered.
WITH scans AS (
    SELECT DISTINCT * FROM tracking_events
    WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT DISTINCT ON (shipment_id)
    shipment_id,
    status,
    event_timestamp,
    CASE status
        WHEN 'Delivered' THEN 0 WHEN 'Out for delivery' THEN 1 WHEN 'At facility' THEN 12 ELSE 24
    END::DOUBLE AS min_hours_remaining,
    CASE status
        WHEN 'Delivered' THEN 0 WHEN 'Out for delivery' THEN 3 WHEN 'At facility' THEN 18 ELSE 48
    END::DOUBLE AS estimated_hours_remaining,
    2 * estimated_hours_remaining - min_hours_remaining AS max_hours_remaining
FROM scans
ORDER BY shipment_id, event_timestamp DESC, event_id DESC
