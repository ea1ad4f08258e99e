-- Revenue and margin overall, by service, by month and for the ten richest region lanes.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
dated AS (
    SELECT
        *,
        coalesce(shipment_date, TIMESTAMPTZ '2025-03-03 00:00:00+00') AT TIME ZONE 'UTC' AS utc,
        year(utc)::INT AS year,
        month(utc)::INT AS month
    FROM kept
),
sections AS (
    SELECT
        CASE
            WHEN grouping(service_level) = 0 THEN 'service_level'
            WHEN grouping(year) = 0 THEN 'month'
            WHEN grouping(origin_region) = 0 THEN 'lane'
            ELSE 'overall'
        END AS section,
        service_level,
        year,
        month,
        origin_region,
        destination_region,
        count(*) AS shipment_count,
        sum(revenue) AS total_revenue,
        avg(revenue) AS avg_revenue,
        avg((revenue - cost) / nullif(revenue, 0)) AS avg_profit_margin
    FROM dated
    GROUP BY GROUPING SETS ((), (service_level), (year, month), (origin_region, destination_region))
)
SELECT *
FROM sections
QUALIFY section <> 'lane' OR 10 >= row_number() OVER (
    PARTITION BY section
    ORDER BY total_revenue DESC NULLS LAST, origin_region NULLS LAST, destination_region NULLS LAST
)
