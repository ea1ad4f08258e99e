-- Flows, punctuality, revenue, emissions, incidents and ratings per region lane.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
factors (vehicle_type, emission_factor) AS (
    VALUES
        ('Small Van', 0.25::DOUBLE),
        ('Medium Truck', 0.18),
        ('Large Truck', 0.15),
        ('Trailer', 0.12),
        ('Air Freight', 0.6)
),
emissions AS (
    SELECT
        *,
        distance_miles * coalesce(weight, 0) / 2000 AS ton_miles,
        ton_miles * coalesce(emission_factor, 0.2) AS co2
    FROM kept
    LEFT JOIN factors USING (vehicle_type)
),
facts AS (
    SELECT 'shipment' AS fact, * FROM emissions
    UNION ALL BY NAME
    SELECT 'incident' AS fact, kept.origin_region, kept.destination_region
    FROM incidents JOIN kept USING (shipment_id)
    UNION ALL BY NAME
    SELECT 'answer' AS fact, origin_region, destination_region, rating
    FROM (SELECT DISTINCT * FROM feedback) JOIN kept USING (shipment_id)
)
SELECT
    origin_region,
    destination_region,
    count(*) FILTER (fact = 'shipment') AS shipment_count,
    avg(distance_miles) AS avg_distance,
    coalesce(sum(weight), 0) AS total_weight,
    sum(revenue) AS total_revenue,
    count(*) FILTER (delivery_date <= promised_delivery_date) / shipment_count AS on_time_rate,
    sum(co2) AS total_emissions,
    avg(co2) AS avg_emissions_per_shipment,
    count(*) FILTER (fact = 'incident') AS incident_count,
    count(*) FILTER (fact = 'answer') AS feedback_count,
    avg(rating) AS avg_rating
FROM facts
GROUP BY origin_region, destination_region
