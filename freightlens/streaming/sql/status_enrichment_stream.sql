-- Status messages decoded, with vehicle and service data and the current delay.
WITH objects AS (
    SELECT
        message_id,
        try_cast(payload AS JSON) AS body,
        '^\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)$' AS zoned
    FROM status_messages
    WHERE json_type(body) = 'OBJECT'
),
decoded AS (
    SELECT
        message_id,
        body ->> 'vehicle_id' AS vehicle_id,
        body ->> 'service_level_id' AS level_id,
        try_cast(regexp_extract(body ->> 'current_status_time', zoned) AS TIMESTAMPTZ)
            AS current_status_time,
        try_cast(regexp_extract(body ->> 'expected_status_time', zoned) AS TIMESTAMPTZ)
            AS expected_status_time,
        epoch(current_status_time) - epoch(expected_status_time) AS delay
    FROM objects
),
services AS (
    SELECT DISTINCT ON (level_id) level_id, service_level, baseline_on_time, baseline_avg_delay
    FROM operating_rules
    WHERE kind = 'service'
    ORDER BY level_id, rule_id DESC
),
vehicles AS (
    SELECT DISTINCT ON (vehicle_id) vehicle_id, vehicle_type
    FROM trips
    ORDER BY vehicle_id, trip_id DESC
)
SELECT
    message_id,
    vehicle_id,
    vehicle_type,
    service_level,
    current_status_time,
    expected_status_time,
    delay / 3600 AS current_delay,
    ((delay > 3600) IS TRUE)::INT AS is_delayed
FROM decoded
LEFT JOIN services USING (level_id)
LEFT JOIN vehicles USING (vehicle_id)
