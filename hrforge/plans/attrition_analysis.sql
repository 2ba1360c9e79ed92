-- Termination rows with tenure, the last review strictly before the exit and context.
WITH ev AS (SELECT DISTINCT * FROM workforce_events),
emp AS (SELECT DISTINCT * FROM employees),
r AS (SELECT DISTINCT * FROM performance_ratings),
j AS (SELECT DISTINCT * FROM jobs),
term AS (
  SELECT DISTINCT ev.event_id, ev.employee_id, ev.event_date AS exit_date, ev.event_type AS exit_type,
         ev.is_regrettable, ev.event_type = 'term_voluntary' AS is_voluntary_term,
         ev.event_type = 'term_involuntary' AS is_involuntary_term, e.dept_id, e.job_id,
         e.location_id AS fact_location, e.gender AS fact_gender, e.perf_tier AS fact_tier
  FROM ev LEFT JOIN emp e ON e.employee_id = ev.employee_id
  WHERE ev.event_type IN ('term_voluntary', 'term_involuntary')
),
rows AS (
  SELECT t.*, e.hire_date, e.gender, e.manager_id FROM term t LEFT JOIN emp e ON e.employee_id = t.employee_id
),
last_review AS (
  SELECT employee_id, exit_date, rating, potential_flag FROM (
    SELECT k.employee_id, k.exit_date, r.rating, r.potential_flag,
           row_number() OVER (PARTITION BY k.employee_id, k.exit_date ORDER BY r.review_date DESC, r.rating_id DESC) AS rn
    FROM (SELECT DISTINCT employee_id, exit_date FROM term WHERE exit_date IS NOT NULL) k
    JOIN r ON r.employee_id = k.employee_id AND r.review_date < k.exit_date
  ) x WHERE rn = 1
)
SELECT rows.event_id, rows.employee_id, rows.exit_date,
       CAST(date_trunc('month', rows.exit_date) AS DATE) AS exit_month,
       rows.exit_type, rows.is_regrettable, rows.is_voluntary_term, rows.is_involuntary_term,
       CAST(12 * (year(rows.exit_date) - year(rows.hire_date)) + month(rows.exit_date) - month(rows.hire_date) AS BIGINT) AS tenure_months,
       round((12 * (year(rows.exit_date) - year(rows.hire_date)) + month(rows.exit_date) - month(rows.hire_date)) / 12.0, 2)::DOUBLE AS tenure_years,
       lr.rating AS last_performance_rating, lr.potential_flag AS last_potential_flag,
       rows.dept_id, rows.gender, rows.manager_id, j.job_level, j.job_family, j.is_critical_role, j.skill_scarcity_tier
FROM rows
LEFT JOIN last_review lr ON lr.employee_id = rows.employee_id AND lr.exit_date = rows.exit_date
LEFT JOIN j ON j.job_id = rows.job_id
