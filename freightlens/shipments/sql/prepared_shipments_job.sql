-- The derived columns of the prepared shipments.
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
    trim(string_split(origin_address, ',')[2], ' ') AS origin_state,
    trim(string_split(origin_address, ',')[3], ' ') AS origin_country,
    destination_city,
    trim(string_split(destination_address, ',')[2], ' ') AS destination_state,
    trim(string_split(destination_address, ',')[3], ' ') AS destination_country,
    transit AS transit_time_hours,
    delay AS delivery_delay_hours,
    on_time AS is_on_time,
    coalesce(contains(service_level, 'Express'), false)::INT AS is_express,
    coalesce(contains(service_level, 'Priority'), false)::INT AS is_priority,
    coalesce(contains(service_level, 'Standard'), false)::INT AS is_standard,
    year(shipped AT TIME ZONE 'UTC')::INT AS shipment_year,
    month(shipped AT TIME ZONE 'UTC')::INT AS shipment_month,
    day(shipped AT TIME ZONE 'UTC')::INT AS shipment_day,
    dayofweek(shipped AT TIME ZONE 'UTC')::INT + 1 AS shipment_day_of_week,
    hour(shipped AT TIME ZONE 'UTC')::INT AS shipment_hour,
    CASE
        WHEN distance_miles < 100 THEN 'Local'
        WHEN distance_miles < 500 THEN 'Regional'
        WHEN distance_miles < 1000 THEN 'National'
        ELSE 'International'
    END AS distance_bin,
    length * width * height / 1728 AS volume_cubic_feet,
    coalesce(weight, 0) / nullif(vehicle_max_weight, 0) AS weight_utilization,
    volume_cubic_feet / nullif(vehicle_max_volume, 0) AS volume_utilization
FROM timed
