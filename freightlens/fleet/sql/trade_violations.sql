-- Every cross-border shipment checked against the rule for its countries.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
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
)
SELECT * FROM trade_checked
