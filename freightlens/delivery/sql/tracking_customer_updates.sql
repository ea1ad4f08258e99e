-- A delivery estimate and a customer message per scanned shipment.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
scans AS (
    SELECT DISTINCT * FROM tracking_events
    WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL
),
last_scans AS (
    SELECT DISTINCT ON (shipment_id)
        *,
        CASE status
            WHEN 'Delivered' THEN 0
            WHEN 'Out for delivery' THEN 3
            WHEN 'At facility' THEN 18
            ELSE 48
        END::DOUBLE AS estimated_hours_remaining
    FROM scans
    ORDER BY shipment_id, event_timestamp DESC, event_id DESC
)
SELECT
    shipment_id,
    coalesce(customer_id, 'UNKNOWN') AS customer_id,
    status,
    location_id,
    event_timestamp,
    estimated_hours_remaining,
    'Your package is currently ' || lower(status) || ' at ' || location_id
        || printf('. Estimated delivery in %.1f hours.', estimated_hours_remaining)
        AS customer_message
FROM last_scans
JOIN kept USING (shipment_id)
