-- Compa-ratio against a band midpoint growing three percent a year since hire.
WITH c AS (SELECT DISTINCT * FROM compensation), emp AS (SELECT DISTINCT * FROM employees),
b AS (SELECT 'BAND_' || job_level AS pay_band_id, max(band_midpoint) AS mid FROM (SELECT DISTINCT * FROM jobs) j GROUP BY 1),
r AS (
  SELECT c.comp_id, c.employee_id, c.effective_date, c.compa_ratio,
         round(c.salary / (b.mid * pow(1.03, date_diff('day', e.hire_date, c.effective_date) / 365.25)), 4) AS m
  FROM c LEFT JOIN b ON b.pay_band_id = c.pay_band_id LEFT JOIN emp e ON e.employee_id = c.employee_id
)
SELECT comp_id, employee_id, effective_date, compa_ratio AS stored_compa_ratio, m AS market_compa_ratio,
       compa_ratio - m AS difference
FROM r
