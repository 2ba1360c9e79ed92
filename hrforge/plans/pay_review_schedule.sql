-- Pay records expected at hire and on each anniversary from 2019 to 2025, and whether one exists.
WITH emp AS (SELECT DISTINCT * FROM employees WHERE hire_date IS NOT NULL),
c AS (SELECT DISTINCT employee_id, effective_date FROM compensation WHERE effective_date IS NOT NULL),
d AS (
  SELECT e.employee_id, e.exit_date, k, CAST(e.hire_date + to_months(CAST(12 * k AS INTEGER)) AS DATE) AS expected_date
  FROM emp e, range(0, 80) t(k)
)
SELECT d.employee_id, d.expected_date, CAST(k AS BIGINT) AS anniversary, c.employee_id IS NOT NULL AS has_record
FROM d LEFT JOIN c ON c.employee_id = d.employee_id AND c.effective_date = d.expected_date
WHERE d.expected_date >= DATE '2019-01-01' AND d.expected_date < DATE '2026-01-01'
  AND (d.exit_date IS NULL OR d.expected_date < d.exit_date)
