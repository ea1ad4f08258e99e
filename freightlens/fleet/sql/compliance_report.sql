-- The number of violations of each kind.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
runs AS (
    SELECT DISTINCT *, epoch(drive_end_time) - epoch(drive_start_time) AS driven
    FROM trips
    WHERE driver_id IS NOT NULL AND trip_date IS NOT NULL
),
hours_checked AS (
    SELECT
        trip_id,
        driver_id,
        trip_date,
        driven / 3600 AS daily_drive_hours,
        sum(driven) OVER (
            PARTITION BY driver_id ORDER BY trip_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
        ) / 3600 AS weekly_drive_hours,
        lag(drive_end_time) OVER (
            PARTITION BY driver_id ORDER BY trip_date, drive_start_time NULLS LAST, trip_id
        ) AS prev_drive_end,
        CASE
            WHEN daily_drive_hours > 11 THEN 'Daily limit exceeded'
            WHEN weekly_drive_hours > 60 THEN 'Weekly limit exceeded'
            WHEN epoch(drive_start_time) - epoch(prev_drive_end) < 10 * 3600
                THEN 'Rest period violation'
        END AS violation
    FROM runs
),
overweight AS (
    SELECT
        shipment_id,
        vehicle_type,
        trunc(coalesce(weight, 0) - vehicle_max_weight)::BIGINT AS excess_pounds,
        'Over weight limit by ' || excess_pounds || ' lbs' AS weight_violation
    FROM kept
    WHERE coalesce(weight, 0) > vehicle_max_weight
),
hazmat_rules AS (
    SELECT DISTINCT ON (hazmat_class) rule_id, hazmat_class, allowed_vehicles, allowed_routes
    FROM operating_rules
    WHERE kind = 'hazmat'
    ORDER BY hazmat_class, rule_id DESC
),
hazmat_checked AS (
    SELECT
        shipment_id,
        hazmat_class,
        vehicle_type,
        route_id,
        rule_id IS NOT NULL AS has_rule,
        CASE
            WHEN NOT list_contains(allowed_vehicles, vehicle_type)
                THEN 'Vehicle not approved for hazmat'
            WHEN NOT list_contains(allowed_routes, route_id) THEN 'Route not approved for hazmat'
        END AS hazmat_violation
    FROM kept
    LEFT JOIN hazmat_rules USING (hazmat_class)
    WHERE hazmat_class IS NOT NULL
),
trade_rules AS (
    SELECT DISTINCT ON (origin_country, destination_country) *
    FROM operating_rules
    WHERE kind = 'trade'
    ORDER BY origin_country, destination_country, rule_id DESC
),
crossings AS (
    SELECT
        shipment_id,
        has_export_license,
        commodity_code,
        trim(string_split(origin_address, ',')[3], ' ') AS origin_country,
        trim(string_split(destination_address, ',')[3], ' ') AS destination_country
    FROM kept
    WHERE origin_country <> '' AND destination_country NOT IN ('', origin_country)
),
trade_checked AS (
    SELECT
        shipment_id,
        origin_country,
        destination_country,
        CASE
            WHEN export_license_required AND NOT has_export_license THEN 'Missing export license'
        END AS export_violation,
        CASE
            WHEN import_restrictions IS NOT NULL
                AND list_contains(restricted_commodities, commodity_code)
                THEN 'Import restriction violation'
        END AS import_violation
    FROM crossings
    LEFT JOIN trade_rules USING (origin_country, destination_country)
),
counts AS (
    SELECT 'hours_of_service' AS section, violation, count(*) AS violation_count
    FROM hours_checked GROUP BY ALL
    UNION ALL
    SELECT 'weight_limits', weight_violation, count(*) FROM overweight GROUP BY ALL
    UNION ALL
    SELECT 'hazardous_materials', hazmat_violation, count(*) FROM hazmat_checked GROUP BY ALL
    UNION ALL
    SELECT 'international_trade', 'Missing export license', count(export_violation)
    FROM trade_checked
    UNION ALL
    SELECT 'international_trade', 'Import restriction violation', count(import_violation)
    FROM trade_checked
)
SELECT * FROM counts WHERE violation IS NOT NULL
