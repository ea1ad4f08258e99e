-- On-time share and mean delay per service level in five-minute periods that start every minute.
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
periods AS (
    SELECT
        to_timestamp(floor(epoch(current_status_time) / 60 - minutes_before) * 60) AS window_start,
        window_start + INTERVAL 5 MINUTES AS window_end,
        service_level,
        count(*) AS total_shipments,
        count(*) FILTER (delay > 3600) AS delayed_count,
        1 - delayed_count / total_shipments AS on_time_percentage,
        avg(delay) / 3600 AS avg_delay
    FROM decoded
    LEFT JOIN services USING (level_id),
        range(5) AS earlier(minutes_before)
    WHERE current_status_time IS NOT NULL
    GROUP BY window_start, service_level
)
SELECT * FROM periods
