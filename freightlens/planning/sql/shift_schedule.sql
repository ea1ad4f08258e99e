-- Each planned day filled with the employees who most want the shift.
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
),
offers AS (
    SELECT
        employee_id,
        facility_id,
        shift_date,
        max(CASE availability_type WHEN 'Preferred' THEN 10 WHEN 'Available' THEN 5 ELSE 1 END)
            AS tenths,
        row_number() OVER (PARTITION BY facility_id, shift_date ORDER BY tenths DESC, employee_id)
            AS place
    FROM planned
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id, facility_id, shift_date
)
SELECT
    employee_id,
    facility_id,
    shift_date,
    tenths / 10 AS preference_score,
    recommended_staffing,
    CASE WHEN place <= recommended_staffing THEN 'Assigned' ELSE 'Not assigned' END
        AS shift_assignment
FROM offers
JOIN needs USING (facility_id, shift_date)
