-- Worked assignments and their estimated hours per employee.
SELECT
    employee_id,
    count(*) AS assignment_count,
    sum(estimated_hours) AS total_hours,
    avg(estimated_hours) AS avg_hours_per_assignment
FROM work_shifts
WHERE shift_date < DATE '2025-03-03'
GROUP BY employee_id
