-- Snapshot features with pay, tier and job as of 2024-07-01.
WITH u AS (SELECT DISTINCT * FROM employee_updates),
loads AS (
  SELECT extracted_at AS load_at, employee_id, first_name, last_name, email, hire_date, gender, birth_date, age_at_hire, job_id,
         coalesce(dept_id, '__NO_DEPT__') AS dept_id_safe, coalesce(manager_id, '__NO_MGR__') AS manager_id_safe,
         coalesce(location_id, '__NO_LOC__') AS location_id_safe
  FROM u
),
ok AS (SELECT load_at, employee_id FROM loads GROUP BY 1, 2 HAVING count(*) = 1),
l AS (SELECT loads.* FROM loads JOIN ok USING (load_at, employee_id)),
c AS (
  SELECT *, lag(job_id) OVER w AS pj, lag(dept_id_safe) OVER w AS pd, lag(manager_id_safe) OVER w AS pm,
         lag(location_id_safe) OVER w AS pl, row_number() OVER w AS rn
  FROM l WINDOW w AS (PARTITION BY employee_id ORDER BY load_at)
),
v AS (
  SELECT * FROM c WHERE rn = 1 OR job_id IS DISTINCT FROM pj OR dept_id_safe <> pd OR manager_id_safe <> pm OR location_id_safe <> pl
),
hist AS (
  SELECT employee_id, first_name, last_name, email, hire_date, gender, birth_date, age_at_hire, job_id, dept_id_safe,
         manager_id_safe, location_id_safe, load_at AS valid_from,
         coalesce(lead(load_at) OVER (PARTITION BY employee_id ORDER BY load_at), TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
  FROM v
),
emp AS (SELECT DISTINCT * FROM employees),
comp AS (SELECT DISTINCT * FROM compensation),
rev AS (SELECT DISTINCT * FROM performance_ratings),
plan AS (SELECT DISTINCT * FROM succession_plan),
s AS (SELECT DISTINCT * FROM survey_responses),
j AS (SELECT DISTINCT * FROM jobs),
pay AS (SELECT employee_id, compa_ratio FROM (
  SELECT employee_id, compa_ratio, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) rn
  FROM comp WHERE effective_date <= DATE '2024-07-01') x WHERE rn = 1),
tier AS (SELECT employee_id, rating FROM (
  SELECT employee_id, rating, row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, rating_id DESC) rn
  FROM rev WHERE review_date <= DATE '2024-07-01') x WHERE rn = 1),
ver AS (SELECT employee_id, job_id FROM hist WHERE valid_from <= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND TIMESTAMPTZ '2024-07-01 00:00:00+00' < valid_to),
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
       CAST(tier.rating AS VARCHAR) AS performance_tier,
       pay.compa_ratio, j.is_critical_role,
       CAST(coalesce(p.successor_readiness_count, 0) AS BIGINT) AS successor_count,
       CAST(round(date_diff('day', e.birth_date, DATE '2024-07-01') / 365.25) AS BIGINT) AS age_at_window_close,
       e.gender, sig.enps, sig.engagement_score, sig.manager_relationship_score,
       coalesce(e.exit_type = 'term_voluntary' AND e.exit_date > DATE '2024-07-01' AND e.exit_date <= DATE '2025-07-01', false) AS voluntary_exit_label
FROM emp e
LEFT JOIN plan p ON p.employee_id = e.employee_id
LEFT JOIN sig ON sig.employee_id = e.employee_id
LEFT JOIN pay ON pay.employee_id = e.employee_id
LEFT JOIN tier ON tier.employee_id = e.employee_id
LEFT JOIN ver ON ver.employee_id = e.employee_id
LEFT JOIN j ON j.job_id = CASE WHEN ver.employee_id IS NOT NULL THEN ver.job_id ELSE e.job_id END
WHERE e.hire_date <= DATE '2024-07-01' AND (e.exit_date IS NULL OR e.exit_date > DATE '2024-07-01')
  AND e.gender IS NOT NULL
