WITH ev AS (SELECT DISTINCT * FROM workforce_events WHERE event_type = 'term_voluntary'),
emp AS (SELECT DISTINCT * FROM employees), p AS (SELECT DISTINCT * FROM succession_plan),
r AS (
  SELECT ev.event_id, ev.employee_id, e.perf_tier, e.employee_id IS NOT NULL AS has_emp,
         CASE WHEN p.succession_id IS NULL THEN false ELSE p.is_critical_role END AS is_critical_role,
         CASE WHEN p.succession_id IS NULL THEN 1 ELSE p.successor_readiness_count END AS successor_count
  FROM ev LEFT JOIN emp e ON e.employee_id = ev.employee_id LEFT JOIN p ON p.employee_id = ev.employee_id
)
SELECT event_id, employee_id, perf_tier, is_critical_role, CAST(successor_count AS BIGINT) AS successor_count,
       CASE WHEN has_emp AND perf_tier IS NOT NULL THEN
         least(0.95, 0.05 + 0.15 * greatest(0, perf_tier - 2)
                     + CASE WHEN is_critical_role THEN 0.20 ELSE 0.0 END
                     + CASE WHEN successor_count = 0 THEN 0.20 ELSE 0.0 END) END::DOUBLE AS regrettable_risk
FROM r
