-- The existing hub nearest to each origin, and the savings by way of it.
WITH kept AS (
    SELECT DISTINCT ON (shipment_id) * FROM shipments ORDER BY shipment_id, record_id DESC
),
nearest AS (
    SELECT
        *,
        (
            SELECT {
                'miles': 2 * 3958.7613 * asin(sqrt(
                    pow(sin(radians(facility_lat - origin_lat) / 2), 2)
                    + cos(radians(origin_lat)) * cos(radians(facility_lat))
                    * pow(sin(radians(facility_lon - origin_lon) / 2), 2)
                )),
                'id': facility_id,
                'lat': facility_lat,
                'lon': facility_lon
            } AS site
            FROM facilities
            WHERE facility_type = 'hub'
                AND facility_lat + facility_lon + origin_lat + origin_lon IS NOT NULL
            ORDER BY site
            LIMIT 1
        ) AS hub
    FROM kept
)
SELECT
    shipment_id,
    hub.id AS hub_id,
    hub.miles AS distance_to_hub,
    hub.miles + 2 * 3958.7613 * asin(sqrt(
        pow(sin(radians(destination_lat - hub.lat) / 2), 2)
        + cos(radians(hub.lat)) * cos(radians(destination_lat))
        * pow(sin(radians(destination_lon - hub.lon) / 2), 2)
    )) AS hub_distance,
    distance_miles - hub_distance AS distance_savings,
    0.15 * distance_savings AS cost_savings
FROM nearest
