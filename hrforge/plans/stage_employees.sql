-- Distinct employee rows, perf_tier renamed.
SELECT employee_id, first_name, last_name, email, gender, birth_date, age_at_hire, dept_id, job_id,
       location_id, manager_id, hire_date, exit_date, exit_type, perf_tier AS performance_tier, compa_ratio
FROM (SELECT DISTINCT * FROM employees) e
