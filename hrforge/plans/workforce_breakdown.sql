-- Quarterly headcount and rates by department and level, department and company.
WITH overview AS (
WITH ev AS (SELECT DISTINCT * FROM workforce_events),
emp AS (SELECT DISTINCT * FROM employees),
j AS (SELECT DISTINCT * FROM jobs),
win AS (
  SELECT CAST(date_trunc('month', min(CASE WHEN event_type = 'hire' THEN event_date END)) AS DATE) AS ws,
         last_day(max(event_date)) AS we
  FROM workforce_events
),
months AS (
  SELECT DISTINCT CAST(date_trunc('month', CAST(d AS DATE)) AS DATE) AS m
  FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d), win
  WHERE CAST(d AS DATE) BETWEEN ws AND we
),
stock AS (
  SELECT months.m AS month_start, e.dept_id, j.job_level, j.job_family, count(*) AS headcount
  FROM months JOIN emp e ON e.hire_date <= months.m AND (e.exit_date IS NULL OR e.exit_date > months.m)
  LEFT JOIN j ON j.job_id = e.job_id
  GROUP BY ALL
),
fact AS (
  SELECT ev.*, e.dept_id, e.job_id FROM ev LEFT JOIN emp e ON e.employee_id = ev.employee_id
),
flows AS (
  SELECT CAST(date_trunc('month', f.event_date) AS DATE) AS month_start, f.dept_id, j.job_level, j.job_family,
         count(*) FILTER (WHERE f.event_type = 'hire') AS hire_count,
         count(*) FILTER (WHERE f.event_type = 'term_voluntary') AS voluntary_term_count,
         count(*) FILTER (WHERE f.event_type = 'term_involuntary') AS involuntary_term_count,
         count(*) FILTER (WHERE f.event_type IN ('term_voluntary', 'term_involuntary')) AS total_term_count
  FROM fact f LEFT JOIN j ON j.job_id = f.job_id
  WHERE CAST(date_trunc('month', f.event_date) AS DATE) IN (SELECT m FROM months)
  GROUP BY ALL
),
joined AS (
  SELECT coalesce(s.month_start, f.month_start) AS month_start,
         coalesce(s.dept_id, f.dept_id) AS dept_id,
         coalesce(s.job_level, f.job_level) AS job_level,
         coalesce(s.job_family, f.job_family) AS job_family,
         CAST(coalesce(s.headcount, 0) AS BIGINT) AS headcount,
         CAST(coalesce(f.hire_count, 0) AS BIGINT) AS hire_count,
         CAST(coalesce(f.voluntary_term_count, 0) AS BIGINT) AS voluntary_term_count,
         CAST(coalesce(f.involuntary_term_count, 0) AS BIGINT) AS involuntary_term_count,
         CAST(coalesce(f.total_term_count, 0) AS BIGINT) AS total_term_count
  FROM stock s FULL JOIN flows f
    ON s.month_start = f.month_start AND s.dept_id IS NOT DISTINCT FROM f.dept_id
   AND s.job_level IS NOT DISTINCT FROM f.job_level AND s.job_family IS NOT DISTINCT FROM f.job_family
)
SELECT joined.month_start, joined.dept_id, d.dept_name, joined.job_level, joined.job_family, headcount,
       hire_count, voluntary_term_count, involuntary_term_count, total_term_count,
       hire_count - total_term_count AS net_change
FROM joined LEFT JOIN (SELECT DISTINCT dept_id, dept_name FROM departments) d ON d.dept_id = joined.dept_id

),
win_m AS (
  SELECT CAST(date_trunc('month', min(CASE WHEN event_type = 'hire' THEN event_date END)) AS DATE) AS ws,
         last_day(max(event_date)) AS we
  FROM workforce_events
),
wmonths AS (
  SELECT DISTINCT CAST(date_trunc('month', CAST(d AS DATE)) AS DATE) AS month_start
  FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d), win_m
  WHERE CAST(d AS DATE) BETWEEN ws AND we
),
q AS (
  SELECT CAST(date_trunc('quarter', month_start) AS DATE) AS quarter_start, count(*) AS n_months FROM wmonths GROUP BY 1
), o AS (SELECT CAST(date_trunc('quarter', month_start) AS DATE) AS quarter_start, * FROM overview),
g AS (
  SELECT quarter_start, 'dept_level' AS grouping_level, dept_id, job_level, sum(headcount) AS hc, sum(hire_count) AS h, sum(total_term_count) AS t FROM o GROUP BY quarter_start, dept_id, job_level
  UNION ALL
  SELECT quarter_start, 'dept', dept_id, NULL, sum(headcount), sum(hire_count), sum(total_term_count) FROM o GROUP BY quarter_start, dept_id
  UNION ALL
  SELECT quarter_start, 'all', NULL, NULL, sum(headcount), sum(hire_count), sum(total_term_count) FROM o GROUP BY quarter_start
), k AS (
  SELECT g.quarter_start, grouping_level, dept_id, job_level, CAST(hc AS DOUBLE) / n_months AS avg_headcount,
         CAST(h AS BIGINT) AS hire_count, CAST(t AS BIGINT) AS total_term_count
  FROM g JOIN q ON q.quarter_start = g.quarter_start
)
SELECT *, CASE WHEN avg_headcount <> 0 THEN total_term_count / avg_headcount END AS attrition_rate,
       CASE WHEN avg_headcount <> 0 THEN hire_count / avg_headcount END AS hiring_rate
FROM k
