-- Pay record in force at each window month start for every active employee row.
WITH emp AS (SELECT DISTINCT * FROM employees), c AS (SELECT DISTINCT * FROM compensation WHERE effective_date IS NOT NULL),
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
em AS (
  SELECT months.m, e.employee_id, row_number() OVER () AS rid
  FROM months JOIN emp e ON e.hire_date <= months.m AND (e.exit_date IS NULL OR e.exit_date > months.m)
),
best AS (
  SELECT rid, comp_id, effective_date, salary, compa_ratio FROM (
    SELECT em.rid, c.comp_id, c.effective_date, c.salary, c.compa_ratio,
           row_number() OVER (PARTITION BY em.rid ORDER BY c.effective_date DESC, c.comp_id DESC) AS rn
    FROM em JOIN c ON c.employee_id = em.employee_id AND c.effective_date <= em.m
  ) x WHERE rn = 1
)
SELECT em.m AS month_start, em.employee_id, b.comp_id, b.effective_date, b.salary, b.compa_ratio
FROM em LEFT JOIN best b ON b.rid = em.rid
