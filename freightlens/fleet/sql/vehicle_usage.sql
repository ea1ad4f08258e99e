-- Miles and days between successive odometer readings of each vehicle.
WITH readings AS (
    SELECT DISTINCT ON (vehicle_id, trip_date) vehicle_id, trip_date, odometer
    FROM trips
    WHERE vehicle_id IS NOT NULL AND trip_date IS NOT NULL
    ORDER BY vehicle_id, trip_date, trip_id DESC
)
SELECT
    *,
    odometer - lag(odometer) OVER vehicle AS miles_since_previous,
    (trip_date - lag(trip_date) OVER vehicle)::INT AS days_since_previous,
    miles_since_previous / days_since_previous AS avg_daily_mileage
FROM readings
WINDOW vehicle AS (PARTITION BY vehicle_id ORDER BY trip_date)
