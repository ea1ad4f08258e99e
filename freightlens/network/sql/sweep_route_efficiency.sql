-- Miles in sweep order against miles in booking order, per destination region.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
stops AS (
    SELECT
        *,
        atan2(
            destination_lat - avg(destination_lat) OVER region + 0,
            destination_lon - avg(destination_lon) OVER region + 0
        ) AS angle
    FROM kept
    WHERE destination_lat IS NOT NULL AND destination_lon IS NOT NULL
    WINDOW region AS (PARTITION BY destination_region)
),
tours AS (
    SELECT *, 'sweep' AS tour, angle AS turn FROM stops
    UNION ALL SELECT *, 'baseline', 0 FROM stops
),
legs AS (
    SELECT *, lag(destination_lat) OVER path AS from_lat, lag(destination_lon) OVER path AS from_lon
    FROM tours
    WINDOW path AS (PARTITION BY tour, destination_region ORDER BY turn, shipment_id)
),
measured AS (
    SELECT
        destination_region,
        tour,
        2 * 3958.7613 * asin(sqrt(
            pow(sin(radians(destination_lat - from_lat) / 2), 2)
            + cos(radians(from_lat)) * cos(radians(destination_lat))
            * pow(sin(radians(destination_lon - from_lon) / 2), 2)
        )) AS miles
    FROM legs
)
SELECT
    destination_region,
    count(*) FILTER (tour = 'sweep') AS stop_count,
    coalesce(sum(miles) FILTER (tour = 'sweep'), 0) AS sweep_miles,
    coalesce(sum(miles) FILTER (tour = 'baseline'), 0) AS baseline_miles,
    1 - sweep_miles / nullif(baseline_miles, 0) AS distance_reduction
FROM measured
GROUP BY destination_region
