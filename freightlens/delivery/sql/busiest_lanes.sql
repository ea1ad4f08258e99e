-- The ten city lanes with the most shipments.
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
    origin_city,
    destination_city,
    row_number() OVER (
        ORDER BY count(*) DESC, origin_city NULLS LAST, destination_city NULLS LAST
    )::INT AS lane_rank,
    origin_city || ' to ' || destination_city AS route,
    count(*) AS shipment_count,
    avg(on_time) AS on_time_rate,
    avg(transit) AS avg_transit_time,
    avg(delay) AS avg_delay_hours
FROM timed
GROUP BY origin_city, destination_city
QUALIFY lane_rank <= 10
