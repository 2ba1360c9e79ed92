WITH emp AS (SELECT DISTINCT * FROM employees)
SELECT employee_id || '-hire' AS event_id, employee_id, hire_date AS event_date, 'hire' AS event_type, false AS is_regrettable
FROM emp WHERE hire_date >= DATE '2021-01-01'
UNION ALL
SELECT employee_id || '-exit', employee_id, exit_date, exit_type,
       CASE WHEN exit_type = 'term_voluntary' THEN NULL ELSE false END
FROM emp WHERE exit_date IS NOT NULL
