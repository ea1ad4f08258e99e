-- Each service's baselines over all its events, and its alerts under the old and the new ones.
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
),
rebased AS (
    SELECT
        *,
        1 - count(*) FILTER (delay > 3600) OVER service / count(*) OVER service AS new_on_time,
        avg(delay) OVER service / 3600 AS new_avg_delay
    FROM trailed
    WHERE service_level IS NOT NULL
    WINDOW service AS (PARTITION BY service_level)
)
SELECT
    service_level,
    count(*) AS event_count,
    any_value(new_on_time) AS baseline_on_time,
    any_value(new_avg_delay) AS baseline_avg_delay,
    count(*) FILTER (
        on_time_percentage < rebased.baseline_on_time - 0.1
        OR avg_delay > rebased.baseline_avg_delay + 0.5
    ) AS current_alerts,
    count(*) FILTER (
        on_time_percentage < new_on_time - 0.1 - 1e-9 OR avg_delay > new_avg_delay + 0.5 + 1e-9
    ) AS proposed_alerts
FROM rebased
GROUP BY service_level
