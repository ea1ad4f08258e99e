-- The events at which a service had fallen behind its baselines.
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
trailed AS (
    SELECT
        *,
        count(*) OVER recent AS total_shipments,
        count(*) FILTER (delay > 3600) OVER recent AS delayed_count,
        1 - delayed_count / total_shipments AS on_time_percentage,
        avg(delay) OVER recent / 3600 AS avg_delay
    FROM decoded
    LEFT JOIN services USING (level_id)
    WHERE current_status_time IS NOT NULL
    WINDOW recent AS (
        PARTITION BY service_level ORDER BY epoch(current_status_time)
        RANGE BETWEEN 300 PRECEDING AND CURRENT ROW
    )
)
SELECT
    message_id,
    service_level,
    current_status_time,
    on_time_percentage,
    baseline_on_time,
    avg_delay,
    baseline_avg_delay,
    'Performance anomaly detected for ' || service_level
        || ' service: On-time ' || (on_time_percentage * 100)::VARCHAR::DECIMAL(38, 1)
        || '% vs baseline ' || (baseline_on_time * 100)::VARCHAR::DECIMAL(38, 1)
        || '%, Delay ' || avg_delay::VARCHAR::DECIMAL(38, 1)
        || 'h vs baseline ' || baseline_avg_delay::VARCHAR::DECIMAL(38, 1)
        || 'h' AS alert_message
FROM trailed
WHERE on_time_percentage < baseline_on_time - 0.1 OR avg_delay > baseline_avg_delay + 0.5
