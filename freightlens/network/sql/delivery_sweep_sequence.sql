-- The stops of each destination region, numbered in sweep order.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
stops AS (
    SELECT
        *,
        atan2(
            destination_lat - avg(destination_lat) OVER region + 0,
            destination_lon - avg(destination_lon) OVER region + 0
        ) AS angle
    FROM kept
    WHERE destination_lat IS NOT NULL AND destination_lon IS NOT NULL
    WINDOW region AS (PARTITION BY destination_region)
)
SELECT
    shipment_id,
    destination_region,
    row_number() OVER (PARTITION BY destination_region ORDER BY angle, shipment_id) - 1
        AS sequence_num,
    destination_lat,
    destination_lon,
    destination_address
FROM stops
