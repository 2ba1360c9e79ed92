-- Employees active at each window quarter start per current department, and how many answered that quarter.
WITH emp AS (SELECT DISTINCT * FROM employees),
s AS (SELECT DISTINCT employee_id, CAST(date_trunc('quarter', survey_date) AS DATE) AS q FROM survey_responses WHERE survey_date IS NOT NULL),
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
quarters AS (SELECT m AS q FROM months WHERE m = CAST(date_trunc('quarter', m) AS DATE)),
act AS (
  SELECT quarters.q, e.employee_id, e.dept_id
  FROM quarters JOIN emp e ON e.hire_date <= quarters.q AND (e.exit_date IS NULL OR e.exit_date > quarters.q)
)
SELECT act.q AS quarter_start, act.dept_id, CAST(count(*) AS BIGINT) AS active_count,
       CAST(count(s.employee_id) AS BIGINT) AS respondents,
       CAST(count(s.employee_id) AS DOUBLE) / count(*) AS participation_rate
FROM act LEFT JOIN s ON s.employee_id = act.employee_id AND s.q = act.q
GROUP BY 1, 2
