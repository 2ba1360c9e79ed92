-- Yearly exits in the window against the average monthly headcount.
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
analysis AS (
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
trend AS (
  SELECT m.month_start, coalesce(hc, 0) AS headcount FROM wmonths m
  LEFT JOIN (SELECT month_start, sum(headcount) AS hc FROM overview GROUP BY 1) p ON p.month_start = m.month_start
), y AS (SELECT CAST(year(month_start) AS BIGINT) AS year, avg(headcount) AS avg_headcount FROM trend GROUP BY 1),
x AS (
  SELECT CAST(year(exit_month) AS BIGINT) AS year, count(*) AS exit_count,
         count(*) FILTER (WHERE is_voluntary_term) AS voluntary_count,
         count(*) FILTER (WHERE is_involuntary_term) AS involuntary_count,
         avg(tenure_years) AS mean_tenure_years,
         count(*) FILTER (WHERE is_voluntary_term AND is_regrettable) AS regret
  FROM analysis WHERE exit_month IN (SELECT month_start FROM wmonths) GROUP BY 1
)
SELECT y.year, CAST(coalesce(exit_count, 0) AS BIGINT) AS exit_count, CAST(coalesce(voluntary_count, 0) AS BIGINT) AS voluntary_count,
       CAST(coalesce(involuntary_count, 0) AS BIGINT) AS involuntary_count, mean_tenure_years, avg_headcount,
       CASE WHEN avg_headcount <> 0 THEN coalesce(voluntary_count, 0) / avg_headcount END AS voluntary_rate,
       CASE WHEN avg_headcount <> 0 THEN coalesce(involuntary_count, 0) / avg_headcount END AS involuntary_rate,
       CASE WHEN coalesce(voluntary_count, 0) <> 0 THEN CAST(regret AS DOUBLE) / voluntary_count END AS regrettable_share
FROM y LEFT JOIN x ON x.year = y.year
