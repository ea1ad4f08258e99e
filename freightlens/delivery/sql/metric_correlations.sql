-- Pearson's coefficient for every ordered pair of shipment measures.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
measures AS (
    SELECT
        shipment_id,
        coalesce(weight, 0) AS weight,
        distance_miles,
        declared_value,
        revenue,
        (epoch(delivery_date) - epoch(shipment_date)) / 3600 AS transit_time_hours,
        (epoch(delivery_date) - epoch(promised_delivery_date)) / 3600 AS delivery_delay_hours
    FROM kept
),
cells AS (
    FROM measures UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE shipment_id)))
)
SELECT
    a.measure AS column_a,
    b.measure AS column_b,
    count(a.amount + b.amount) AS pair_count,
    nullif(corr(a.amount, b.amount), 'NaN'::DOUBLE) AS correlation
FROM cells AS a
JOIN cells AS b USING (shipment_id)
GROUP BY a.measure, b.measure
