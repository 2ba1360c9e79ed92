WITH c AS (SELECT DISTINCT * FROM compensation), emp AS (SELECT DISTINCT * FROM employees),
     j AS (SELECT DISTINCT * FROM jobs)
SELECT c.comp_id, c.employee_id, c.effective_date, c.salary, c.currency, c.pay_band_id, c.compa_ratio,
       e.dept_id, e.job_id, e.location_id, e.gender, j.job_level, j.job_family, j.band_midpoint
FROM c LEFT JOIN emp e ON e.employee_id = c.employee_id
LEFT JOIN j ON j.job_id = e.job_id
