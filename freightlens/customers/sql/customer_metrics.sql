-- Six measures per customer, raw and as z-scores.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
measured AS (
    SELECT
        coalesce(customer_id, 'UNKNOWN') AS customer_id,
        count(*) AS shipment_count,
        sum(revenue) AS total_revenue,
        avg(revenue) AS avg_revenue,
        avg(coalesce(weight, 0)) AS avg_weight,
        count(DISTINCT service_level) AS service_levels_used,
        count(*) FILTER (delivery_date <= promised_delivery_date) / count(*) AS on_time_rate
    FROM kept
    GROUP BY 1
),
cells AS (
    FROM (FROM measured WHERE total_revenue IS NOT NULL)
    UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE customer_id)))
),
scored AS (
    SELECT
        customer_id,
        measure,
        CASE
            WHEN min(amount) OVER same = max(amount) OVER same THEN 0
            ELSE (amount - avg(amount) OVER same) / stddev_samp(amount) OVER same
        END AS z
    FROM cells
    WINDOW same AS (PARTITION BY measure)
)
SELECT
    measured.*,
    max(z) FILTER (measure = 'shipment_count') AS z_shipment_count,
    max(z) FILTER (measure = 'total_revenue') AS z_total_revenue,
    max(z) FILTER (measure = 'avg_revenue') AS z_avg_revenue,
    max(z) FILTER (measure = 'avg_weight') AS z_avg_weight,
    max(z) FILTER (measure = 'service_levels_used') AS z_service_levels_used,
    max(z) FILTER (measure = 'on_time_rate') AS z_on_time_rate
FROM measured
LEFT JOIN scored USING (customer_id)
GROUP BY ALL
