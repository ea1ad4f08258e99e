-- The shipments that are heavier than their vehicle may carry.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
overweight AS (
    SELECT
        shipment_id,
        vehicle_type,
        trunc(coalesce(weight, 0) - vehicle_max_weight)::BIGINT AS excess_pounds,
        'Over weight limit by ' || excess_pounds || ' lbs' AS weight_violation
    FROM kept
    WHERE coalesce(weight, 0) > vehicle_max_weight
)
SELECT * FROM overweight
