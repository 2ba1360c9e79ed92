-- Review dates every six months of tenure, added to the hire date, inside 2021-2025.
WITH emp AS (SELECT DISTINCT * FROM employees WHERE hire_date IS NOT NULL),
r AS (SELECT DISTINCT employee_id, review_date FROM performance_ratings WHERE review_date IS NOT NULL),
d AS (
  SELECT e.employee_id, e.exit_date, k, CAST(e.hire_date + to_months(CAST(6 * k AS INTEGER)) AS DATE) AS review_date
  FROM emp e, range(1, 80) t(k)
)
SELECT d.employee_id, d.review_date, CASE WHEN k % 2 = 1 THEN 'MID' ELSE 'YEAR_END' END AS review_cycle,
       r.employee_id IS NOT NULL AS has_review
FROM d LEFT JOIN r ON r.employee_id = d.employee_id AND r.review_date = d.review_date
WHERE d.review_date >= DATE '2021-01-01' AND d.review_date < DATE '2026-01-01'
  AND (d.exit_date IS NULL OR d.review_date < d.exit_date)
