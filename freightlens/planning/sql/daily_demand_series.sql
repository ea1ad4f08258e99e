-- A gap-free daily shipment count per origin region, with calendar features and lags.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
counts AS (
    SELECT origin_region, (shipment_date AT TIME ZONE 'UTC')::DATE AS shipment_day, count(*) AS n
    FROM kept
    WHERE origin_region IS NOT NULL AND shipment_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT
        origin_region,
        unnest((
            SELECT generate_series(min(shipment_day), max(shipment_day), INTERVAL 1 DAY) FROM counts
        ))::DATE AS shipment_day
    FROM (SELECT DISTINCT origin_region FROM counts)
)
SELECT
    origin_region,
    shipment_day,
    coalesce(n, 0) AS daily_shipments,
    dayofweek(shipment_day)::INT + 1 AS day_of_week,
    month(shipment_day)::INT AS month,
    year(shipment_day)::INT AS year,
    (isodow(shipment_day) >= 6)::INT AS is_weekend,
    coalesce(lag(n, 1) OVER region, 0) AS shipments_lag_1,
    coalesce(lag(n, 7) OVER region, 0) AS shipments_lag_7,
    coalesce(lag(n, 30) OVER region, 0) AS shipments_lag_30
FROM calendar
LEFT JOIN counts USING (origin_region, shipment_day)
WINDOW region AS (PARTITION BY origin_region ORDER BY shipment_day)
