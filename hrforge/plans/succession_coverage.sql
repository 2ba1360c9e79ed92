-- Per department: plans, critical roles, covered roles, roles at risk and coverage.
WITH p AS (SELECT DISTINCT * FROM succession_plan), emp AS (SELECT DISTINCT * FROM employees),
r AS (SELECT p.*, e.dept_id FROM p LEFT JOIN emp e ON e.employee_id = p.employee_id)
SELECT dept_id, CAST(count(*) AS BIGINT) AS plan_count,
       CAST(count(*) FILTER (WHERE is_critical_role) AS BIGINT) AS critical_count,
       CAST(count(*) FILTER (WHERE is_critical_role AND successor_readiness_count >= 1) AS BIGINT) AS covered_count,
       CAST(count(*) FILTER (WHERE is_critical_role AND successor_readiness_count = 0) AS BIGINT) AS at_risk_count,
       CASE WHEN count(*) FILTER (WHERE is_critical_role) > 0 THEN
         CAST(count(*) FILTER (WHERE is_critical_role AND successor_readiness_count >= 1) AS DOUBLE) / count(*) FILTER (WHERE is_critical_role) END AS coverage
FROM r GROUP BY dept_id
