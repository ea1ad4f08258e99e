-- Delivery performance by the weather observed at the origin.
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
),
reports AS (
    SELECT DISTINCT ON (city, weather_date) city, weather_date, weather_condition AS observed
    FROM city_weather
    ORDER BY city, weather_date, report_id DESC
)
SELECT
    coalesce(observed, timed.weather_condition) AS weather_condition,
    count(*) AS shipment_count,
    avg(on_time) AS on_time_rate,
    avg(transit) AS avg_transit_time,
    avg(delay) AS avg_delay_hours
FROM timed
LEFT JOIN reports ON city = origin_city AND weather_date = (shipped AT TIME ZONE 'UTC')::DATE
GROUP BY 1
