WITH r AS (SELECT DISTINCT * FROM performance_ratings), emp AS (SELECT DISTINCT * FROM employees)
SELECT r.rating_id, r.employee_id, r.review_date, r.review_cycle, r.rating AS performance_rating,
       r.potential_flag, e.dept_id, e.job_id, e.gender
FROM r LEFT JOIN emp e ON e.employee_id = r.employee_id
