-- The declared raw-table tests with their failing row counts.
WITH t AS (
  SELECT 'departments' AS table_name, 'dept_id' AS column_name, 'not_null' AS test, (SELECT count(*) FROM departments WHERE dept_id IS NULL) AS failing_rows
  UNION ALL SELECT 'jobs', 'job_id', 'not_null', (SELECT count(*) FROM jobs WHERE job_id IS NULL)
  UNION ALL SELECT 'locations', 'location_id', 'not_null', (SELECT count(*) FROM locations WHERE location_id IS NULL)
  UNION ALL SELECT 'employees', 'employee_id', 'not_null', (SELECT count(*) FROM employees WHERE employee_id IS NULL)
  UNION ALL SELECT 'workforce_events', 'event_id', 'not_null', (SELECT count(*) FROM workforce_events WHERE event_id IS NULL)
  UNION ALL SELECT 'compensation', 'comp_id', 'not_null', (SELECT count(*) FROM compensation WHERE comp_id IS NULL)
  UNION ALL SELECT 'performance_ratings', 'rating_id', 'not_null', (SELECT count(*) FROM performance_ratings WHERE rating_id IS NULL)
  UNION ALL SELECT 'survey_responses', 'survey_id', 'not_null', (SELECT count(*) FROM survey_responses WHERE survey_id IS NULL)
  UNION ALL SELECT 'succession_plan', 'succession_id', 'not_null', (SELECT count(*) FROM succession_plan WHERE succession_id IS NULL)
  UNION ALL SELECT 'workforce_events', 'employee_id', 'not_null', (SELECT count(*) FROM workforce_events WHERE employee_id IS NULL)
  UNION ALL SELECT 'compensation', 'employee_id', 'not_null', (SELECT count(*) FROM compensation WHERE employee_id IS NULL)
  UNION ALL SELECT 'performance_ratings', 'employee_id', 'not_null', (SELECT count(*) FROM performance_ratings WHERE employee_id IS NULL)
  UNION ALL SELECT 'survey_responses', 'employee_id', 'not_null', (SELECT count(*) FROM survey_responses WHERE employee_id IS NULL)
  UNION ALL SELECT 'succession_plan', 'employee_id', 'not_null', (SELECT count(*) FROM succession_plan WHERE employee_id IS NULL)
  UNION ALL SELECT 'employees', 'hire_date', 'not_null', (SELECT count(*) FROM employees WHERE hire_date IS NULL)
  UNION ALL SELECT 'employees', 'job_id', 'not_null', (SELECT count(*) FROM employees WHERE job_id IS NULL)
  UNION ALL SELECT 'employees', 'gender', 'not_null', (SELECT count(*) FROM employees WHERE gender IS NULL)
  UNION ALL SELECT 'employees', 'birth_date', 'not_null', (SELECT count(*) FROM employees WHERE birth_date IS NULL)
  UNION ALL SELECT 'employees', 'age_at_hire', 'not_null', (SELECT count(*) FROM employees WHERE age_at_hire IS NULL)
  UNION ALL SELECT 'workforce_events', 'event_date', 'not_null', (SELECT count(*) FROM workforce_events WHERE event_date IS NULL)
  UNION ALL SELECT 'workforce_events', 'event_type', 'not_null', (SELECT count(*) FROM workforce_events WHERE event_type IS NULL)
  UNION ALL SELECT 'compensation', 'effective_date', 'not_null', (SELECT count(*) FROM compensation WHERE effective_date IS NULL)
  UNION ALL SELECT 'performance_ratings', 'review_date', 'not_null', (SELECT count(*) FROM performance_ratings WHERE review_date IS NULL)
  UNION ALL SELECT 'survey_responses', 'survey_date', 'not_null', (SELECT count(*) FROM survey_responses WHERE survey_date IS NULL)
  UNION ALL SELECT 'departments', 'dept_id', 'unique', (SELECT count(*) FROM (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'jobs', 'job_id', 'unique', (SELECT count(*) FROM (SELECT job_id FROM jobs WHERE job_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'locations', 'location_id', 'unique', (SELECT count(*) FROM (SELECT location_id FROM locations WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'employees', 'employee_id', 'unique', (SELECT count(*) FROM (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'workforce_events', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM workforce_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'compensation', 'comp_id', 'unique', (SELECT count(*) FROM (SELECT comp_id FROM compensation WHERE comp_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'performance_ratings', 'rating_id', 'unique', (SELECT count(*) FROM (SELECT rating_id FROM performance_ratings WHERE rating_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'survey_responses', 'survey_id', 'unique', (SELECT count(*) FROM (SELECT survey_id FROM survey_responses WHERE survey_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'succession_plan', 'succession_id', 'unique', (SELECT count(*) FROM (SELECT succession_id FROM succession_plan WHERE succession_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'employees', 'gender', 'accepted_values', (SELECT count(*) FROM employees WHERE gender NOT IN ('M', 'F', 'NB'))
  UNION ALL SELECT 'workforce_events', 'event_type', 'accepted_values', (SELECT count(*) FROM workforce_events WHERE event_type NOT IN ('hire', 'terminate', 'promote', 'dept_change', 'mgr_change', 'comp_change', 'term_voluntary', 'term_involuntary'))
  UNION ALL SELECT 'performance_ratings', 'review_cycle', 'accepted_values', (SELECT count(*) FROM performance_ratings WHERE review_cycle NOT IN ('MID', 'YEAR_END'))
  UNION ALL SELECT 'performance_ratings', 'potential_flag', 'accepted_values', (SELECT count(*) FROM performance_ratings WHERE potential_flag NOT IN ('LOW', 'MID', 'HIGH'))
  UNION ALL SELECT 'survey_responses', 'response_category', 'accepted_values', (SELECT count(*) FROM survey_responses WHERE response_category NOT IN ('PROMOTER', 'PASSIVE', 'DETRACTOR'))
  UNION ALL SELECT 'employees', 'job_id', 'relationships', (SELECT count(*) FROM employees WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs WHERE job_id IS NOT NULL))
  UNION ALL SELECT 'employees', 'dept_id', 'relationships', (SELECT count(*) FROM employees WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL))
  UNION ALL SELECT 'employees', 'location_id', 'relationships', (SELECT count(*) FROM employees WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL))
  UNION ALL SELECT 'workforce_events', 'employee_id', 'relationships', (SELECT count(*) FROM workforce_events WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
  UNION ALL SELECT 'compensation', 'employee_id', 'relationships', (SELECT count(*) FROM compensation WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
  UNION ALL SELECT 'performance_ratings', 'employee_id', 'relationships', (SELECT count(*) FROM performance_ratings WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
  UNION ALL SELECT 'survey_responses', 'employee_id', 'relationships', (SELECT count(*) FROM survey_responses WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
  UNION ALL SELECT 'succession_plan', 'employee_id', 'relationships', (SELECT count(*) FROM succession_plan WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL))
  UNION ALL SELECT 'employees', 'age_at_hire', 'accepted_range', (SELECT count(*) FROM employees WHERE age_at_hire NOT BETWEEN 18 AND 70)
)
SELECT table_name, column_name, test, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed FROM t
