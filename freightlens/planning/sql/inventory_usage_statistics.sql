-- The mean and spread of daily usage for each product and warehouse.
WITH counts AS (
    SELECT DISTINCT ON (product_id, warehouse_id, usage_date) *
    FROM inventory_usage
    ORDER BY product_id, warehouse_id, usage_date, entry_id DESC
)
SELECT
    product_id,
    warehouse_id,
    count(*) AS days_recorded,
    avg(daily_usage) AS avg_daily_usage,
    stddev_samp(daily_usage) AS usage_stddev
FROM counts
GROUP BY product_id, warehouse_id
