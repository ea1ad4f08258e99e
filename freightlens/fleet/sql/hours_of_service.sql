-- Every run checked against the daily, weekly and rest limits.
WITH runs AS (
    SELECT DISTINCT *, epoch(drive_end_time) - epoch(drive_start_time) AS driven
    FROM trips
    WHERE driver_id IS NOT NULL AND trip_date IS NOT NULL
),
hours_checked AS (
    SELECT
        trip_id,
        driver_id,
        trip_date,
        driven / 3600 AS daily_drive_hours,
        sum(driven) OVER (
            PARTITION BY driver_id ORDER BY trip_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
        ) / 3600 AS weekly_drive_hours,
        lag(drive_end_time) OVER (
            PARTITION BY driver_id ORDER BY trip_date, drive_start_time NULLS LAST, trip_id
        ) AS prev_drive_end,
        CASE
            WHEN daily_drive_hours > 11 THEN 'Daily limit exceeded'
            WHEN weekly_drive_hours > 60 THEN 'Weekly limit exceeded'
            WHEN epoch(drive_start_time) - epoch(prev_drive_end) < 10 * 3600
                THEN 'Rest period violation'
        END AS violation
    FROM runs
)
SELECT * FROM hours_checked
