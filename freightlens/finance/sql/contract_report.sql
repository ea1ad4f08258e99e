-- Every customer contract measured against its terms.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
)
SELECT
    contract_id,
    terms.customer_id,
    min_shipments,
    target_discount,
    count(*) AS actual_shipments,
    sum(revenue) AS total_revenue,
    count(*) FILTER (delivery_date <= promised_delivery_date) / count(*) AS on_time_rate,
    count(*) FILTER (service_level = preferred_service) / count(*) AS preferred_service_usage,
    (actual_shipments >= min_shipments) IS TRUE AS met_minimum,
    CASE
        WHEN met_minimum AND on_time_rate >= 0.9 AND preferred_service_usage >= 0.7
            THEN target_discount
        ELSE 0
    END AS earned_discount,
    CASE
        WHEN NOT met_minimum THEN 'Renegotiate minimum shipment requirement'
        WHEN on_time_rate < 0.8 THEN 'Adjust service level expectations'
        WHEN preferred_service_usage < 0.5 THEN 'Revise pricing for preferred service'
    END AS recommendation
FROM customer_contracts AS terms
JOIN kept ON coalesce(kept.customer_id, 'UNKNOWN') = terms.customer_id
GROUP BY contract_id, terms.customer_id, min_shipments, target_discount
