-- Feature snapshots at the 13 quarter starts 2022-01-01 to 2025-01-01.
WITH emp AS (SELECT DISTINCT * FROM employees),
plan AS (SELECT DISTINCT * FROM succession_plan),
sv AS (SELECT DISTINCT * FROM survey_responses),
j AS (SELECT DISTINCT * FROM jobs),
snaps AS (SELECT CAST(d AS DATE) AS snap FROM range(DATE '2022-01-01', DATE '2025-01-02', INTERVAL 3 MONTH) t(d)),
sig AS (
  SELECT employee_id, s.snap,
         CAST(round(100.0 * (count(*) FILTER (WHERE response_category = 'PROMOTER') - count(*) FILTER (WHERE response_category = 'DETRACTOR')) / count(*)) AS BIGINT) AS enps,
         avg(engagement_score) AS engagement_score,
         avg(manager_relationship_score) AS manager_relationship_score
  FROM sv, snaps s WHERE sv.survey_date <= s.snap
  GROUP BY employee_id, s.snap
)
SELECT e.employee_id, s.snap AS snapshot_date,
       CAST(12 * (year(s.snap) - year(e.hire_date)) + month(s.snap) - month(e.hire_date) AS BIGINT) AS tenure_months,
       CAST(e.perf_tier AS VARCHAR) AS performance_tier,
       e.compa_ratio, j.is_critical_role,
       CAST(coalesce(p.successor_readiness_count, 0) AS BIGINT) AS successor_count,
       CAST(round(date_diff('day', e.birth_date, s.snap) / 365.25) AS BIGINT) AS age_at_window_close,
       e.gender, sig.enps, sig.engagement_score, sig.manager_relationship_score,
       coalesce(e.exit_type = 'term_voluntary' AND e.exit_date > s.snap AND e.exit_date <= CAST(s.snap + INTERVAL 12 MONTH AS DATE), false) AS voluntary_exit_label
FROM emp e JOIN snaps s ON e.hire_date <= s.snap AND (e.exit_date IS NULL OR e.exit_date > s.snap)
LEFT JOIN plan p ON p.employee_id = e.employee_id
LEFT JOIN sig ON sig.employee_id = e.employee_id AND sig.snap = s.snap
LEFT JOIN j ON j.job_id = e.job_id
WHERE e.hire_date <= s.snap AND (e.exit_date IS NULL OR e.exit_date > s.snap)
  AND e.gender IS NOT NULL
