WITH emp AS (SELECT DISTINCT * FROM employees)
SELECT manager_id, CAST(count(*) AS BIGINT) AS direct_reports,
       manager_id IN (SELECT employee_id FROM emp) AS manager_exists
FROM emp WHERE manager_id IS NOT NULL GROUP BY manager_id
