WITH emp AS (SELECT DISTINCT * FROM employees)
SELECT employee_id, age_at_hire, hire_date, birth_date, age_at_hire < 18 AS age_flag,
       date_diff('day', birth_date, hire_date) < 6574 AS gap_flag
FROM emp
WHERE age_at_hire < 18 OR coalesce(date_diff('day', birth_date, hire_date) < 6574, false)
