WITH emp AS (SELECT DISTINCT * FROM employees)
SELECT employee_id, hire_date,
       CASE WHEN exit_date < DATE '2025-01-01' THEN exit_date END AS observed_exit_date,
       CASE WHEN exit_date < DATE '2025-01-01' THEN exit_type END AS observed_exit_type,
       NOT coalesce(exit_date < DATE '2025-01-01', false) AS censored
FROM emp WHERE hire_date < DATE '2025-01-01'
