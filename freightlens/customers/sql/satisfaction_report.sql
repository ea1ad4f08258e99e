-- Unhappy customers by service level and origin region, with the likely remedy.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
)
SELECT
    kept.service_level,
    origin_region,
    count(*) AS feedback_count,
    avg(epoch(delivery_date) - epoch(promised_delivery_date)) / 3600 AS avg_delay,
    avg(is_damaged) AS damage_rate,
    avg(contact_count) AS avg_contacts,
    CASE
        WHEN avg_delay > 24 THEN 'Improve on-time delivery for this route'
        WHEN damage_rate > 0.1 THEN 'Enhance package handling procedures'
        WHEN avg_contacts > 2 THEN 'Improve communication and tracking updates'
        ELSE 'General service improvement needed'
    END AS recommendation
FROM (SELECT DISTINCT * FROM feedback)
JOIN kept USING (shipment_id)
WHERE rating < 3
GROUP BY kept.service_level, origin_region
