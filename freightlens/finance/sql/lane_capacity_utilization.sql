-- Weekly shipments of each region lane against its planned capacity.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
weekly AS (
    SELECT
        origin_region,
        destination_region,
        week(shipment_date AT TIME ZONE 'UTC')::INT AS week_of_year,
        count(*) AS shipment_count
    FROM kept
    WHERE shipment_date IS NOT NULL
    GROUP BY ALL
),
lane_plan AS (
    SELECT DISTINCT ON (origin_region, destination_region, week_of_year) *
    FROM operating_rules
    WHERE kind = 'lane'
    ORDER BY origin_region, destination_region, week_of_year, rule_id DESC
)
SELECT
    origin_region,
    destination_region,
    week_of_year AS week,
    shipment_count,
    capacity,
    shipment_count / nullif(capacity, 0) AS utilization
FROM weekly
LEFT JOIN lane_plan USING (origin_region, destination_region, week_of_year)
