-- Latest effective date per employee and the latest non-NULL salary and compa-ratio.
WITH c AS (SELECT DISTINCT * FROM compensation WHERE effective_date IS NOT NULL),
d AS (SELECT employee_id, max(effective_date) AS last_effective_date FROM c GROUP BY 1),
s AS (SELECT employee_id, salary FROM (
  SELECT employee_id, salary, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) rn
  FROM c WHERE salary IS NOT NULL) x WHERE rn = 1),
r AS (SELECT employee_id, compa_ratio FROM (
  SELECT employee_id, compa_ratio, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) rn
  FROM c WHERE compa_ratio IS NOT NULL) x WHERE rn = 1)
SELECT d.employee_id, d.last_effective_date, s.salary, r.compa_ratio
FROM d LEFT JOIN s ON s.employee_id = d.employee_id LEFT JOIN r ON r.employee_id = d.employee_id
