-- Volume and delivery performance by month, ISO week and day.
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
days AS (
    SELECT shipped AT TIME ZONE 'UTC' AS utc, on_time, transit, delay FROM timed
),
periods AS (
    SELECT 'month' AS grain, strftime(utc, '%Y-%m') AS period, * FROM days
    UNION ALL SELECT 'week', strftime(utc, '%G-%V'), * FROM days
    UNION ALL SELECT 'day', strftime(utc, '%Y-%m-%d'), * FROM days
)
SELECT
    grain,
    period,
    count(*) AS shipment_volume,
    avg(on_time) AS on_time_rate,
    avg(transit) AS avg_transit_time,
    avg(delay) AS avg_delay_hours
FROM periods
GROUP BY grain, period
