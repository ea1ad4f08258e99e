-- Every hazardous shipment checked against the rule for its class.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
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
)
SELECT * FROM hazmat_checked
