-- Features and label for employees active on 2024-07-01; NULL gender quarantined.
WITH emp AS (SELECT DISTINCT * FROM employees),
plan AS (SELECT DISTINCT * FROM succession_plan),
s AS (SELECT DISTINCT * FROM survey_responses),
j AS (SELECT DISTINCT * FROM jobs),
sig AS (
  SELECT employee_id,
         CAST(round(100.0 * (count(*) FILTER (WHERE response_category = 'PROMOTER') - count(*) FILTER (WHERE response_category = 'DETRACTOR')) / count(*)) AS BIGINT) AS enps,
         avg(engagement_score) AS engagement_score,
         avg(manager_relationship_score) AS manager_relationship_score
  FROM s WHERE survey_date <= DATE '2024-07-01'
  GROUP BY employee_id
)
SELECT e.employee_id, DATE '2024-07-01' AS snapshot_date,
       CAST(12 * (2024 - year(e.hire_date)) + 7 - month(e.hire_date) AS BIGINT) AS tenure_months,
       CAST(e.perf_tier AS VARCHAR) AS performance_tier,
       e.compa_ratio, j.is_critical_role,
       CAST(coalesce(p.successor_readiness_count, 0) AS BIGINT) AS successor_count,
       CAST(round(date_diff('day', e.birth_date, DATE '2024-07-01') / 365.25) AS BIGINT) AS age_at_window_close,
       e.gender, sig.enps, sig.engagement_score, sig.manager_relationship_score,
       coalesce(e.exit_type = 'term_voluntary' AND e.exit_date > DATE '2024-07-01' AND e.exit_date <= DATE '2025-07-01', false) AS voluntary_exit_label
FROM emp e
LEFT JOIN plan p ON p.employee_id = e.employee_id
LEFT JOIN sig ON sig.employee_id = e.employee_id
LEFT JOIN j ON j.job_id = e.job_id
WHERE e.hire_date <= DATE '2024-07-01' AND (e.exit_date IS NULL OR e.exit_date > DATE '2024-07-01')
  AND e.gender IS NOT NULL
