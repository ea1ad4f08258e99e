-- Region lanes with a mean profit margin of at least 30%.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
)
SELECT
    origin_region,
    destination_region,
    count(*) AS shipment_count,
    sum(revenue) AS total_revenue,
    sum(revenue - cost) AS total_profit,
    avg((revenue - cost) / nullif(revenue, 0)) AS avg_profit_margin
FROM kept
WHERE cost IS NOT NULL
GROUP BY origin_region, destination_region
HAVING avg_profit_margin >= 0.3
