-- Every shipment with the figures of its city lane.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
dated AS (
    SELECT *, coalesce(shipment_date, TIMESTAMPTZ '2025-03-03 00:00:00+00') AS shipped FROM kept
),
timed AS (
    SELECT
        *,
        trim(string_split(origin_address, ',')[1], ' ') AS origin_city,
        trim(string_split(destination_address, ',')[1], ' ') AS destination_city,
        coalesce(delivery_date <= promised_delivery_date, false)::INT AS on_time,
        (epoch(delivery_date) - epoch(shipped)) / 3600 AS transit,
        (epoch(delivery_date) - epoch(promised_delivery_date)) / 3600 AS delay
    FROM dated
)
SELECT
    shipment_id,
    origin_city,
    destination_city,
    count(*) OVER lane AS total_shipments_route,
    avg(coalesce(weight, 0)) OVER lane AS avg_weight_route,
    avg(transit) OVER lane AS avg_transit_time_route
FROM timed
WINDOW lane AS (PARTITION BY origin_city, destination_city)
