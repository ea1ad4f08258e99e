-- Fuel economy and cost by vehicle type, route type and driver.
SELECT
    vehicle_type,
    route_type,
    driver_id,
    count(*) AS trip_count,
    avg(miles / nullif(fuel_used, 0)) AS avg_mpg,
    stddev_samp(miles / nullif(fuel_used, 0)) AS mpg_stddev,
    sum(fuel_used * fuel_price_per_gallon) AS total_fuel_cost
FROM (SELECT DISTINCT * FROM trips)
GROUP BY vehicle_type, route_type, driver_id
