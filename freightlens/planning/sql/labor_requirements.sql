-- The labor hours and staff that each facility needs on each planned day.
WITH history AS (
    SELECT
        facility_id,
        dayofweek(shift_date) AS weekday,
        sum(units_processed) / nullif(sum(labor_hours), 0) AS productivity,
        avg(overtime_hours) AS avg_overtime
    FROM work_shifts
    WHERE shift_date < DATE '2025-03-03'
    GROUP BY ALL
),
planned AS (
    SELECT *, dayofweek(shift_date) AS weekday
    FROM work_shifts
    WHERE facility_id IS NOT NULL AND shift_date >= DATE '2025-03-03'
),
needs AS (
    SELECT
        facility_id,
        shift_date,
        sum(planned.forecasted_units) AS forecasted_units,
        productivity,
        avg_overtime,
        sum(planned.forecasted_units) / nullif(coalesce(productivity, 1), 0)
            AS required_labor_hours,
        ceil(round(required_labor_hours / 8, 9))::BIGINT AS recommended_staffing
    FROM planned
    LEFT JOIN history USING (facility_id, weekday)
    GROUP BY facility_id, shift_date, productivity, avg_overtime
)
SELECT * FROM needs
