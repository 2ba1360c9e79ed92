-- Headcount per window month and department in force at the month start per the history.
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
act AS (
  SELECT months.m, e.employee_id FROM months JOIN emp e ON e.hire_date <= months.m AND (e.exit_date IS NULL OR e.exit_date > months.m)
)
SELECT act.m AS month_start, h.dept_id_safe, CAST(count(*) AS BIGINT) AS headcount
FROM act LEFT JOIN hist h ON h.employee_id = act.employee_id
  AND h.valid_from <= CAST(act.m AS TIMESTAMP) AT TIME ZONE 'UTC' AND CAST(act.m AS TIMESTAMP) AT TIME ZONE 'UTC' < h.valid_to
GROUP BY 1, 2
