WITH rel AS (
  SELECT 'workforce_events.employee_id' AS child, 'employees.employee_id' AS parent, employee_id AS k FROM workforce_events
  UNION ALL SELECT 'compensation.employee_id', 'employees.employee_id', employee_id FROM compensation
  UNION ALL SELECT 'performance_ratings.employee_id', 'employees.employee_id', employee_id FROM performance_ratings
  UNION ALL SELECT 'survey_responses.employee_id', 'employees.employee_id', employee_id FROM survey_responses
  UNION ALL SELECT 'succession_plan.employee_id', 'employees.employee_id', employee_id FROM succession_plan
  UNION ALL SELECT 'employees.dept_id', 'departments.dept_id', dept_id FROM employees
  UNION ALL SELECT 'employees.job_id', 'jobs.job_id', job_id FROM employees
  UNION ALL SELECT 'employees.location_id', 'locations.location_id', location_id FROM employees
  UNION ALL SELECT 'employees.manager_id', 'employees.employee_id', manager_id FROM employees
), parents AS (
  SELECT 'employees.employee_id' AS parent, employee_id AS k FROM employees
  UNION ALL SELECT 'departments.dept_id', dept_id FROM departments
  UNION ALL SELECT 'jobs.job_id', job_id FROM jobs
  UNION ALL SELECT 'locations.location_id', location_id FROM locations
), o AS (
  SELECT DISTINCT child, parent, k FROM rel
  WHERE k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent = rel.parent AND p.k = rel.k)
), names AS (SELECT DISTINCT child, parent FROM rel)
SELECT names.child, names.parent, CAST(count(o.k) AS BIGINT) AS orphan_count,
       coalesce(list_slice(list_sort(list(o.k) FILTER (WHERE o.k IS NOT NULL)), 1, 5), []) AS sample_keys,
       count(o.k) = 0 AS passed
FROM names LEFT JOIN o ON o.child = names.child
GROUP BY names.child, names.parent
