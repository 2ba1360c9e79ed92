-- Departments plus the sentinel for a missing department.
SELECT dept_id, dept_name FROM (SELECT DISTINCT * FROM departments) d
UNION ALL
SELECT '__NO_DEPT__', 'Sentinel — source NULL'
