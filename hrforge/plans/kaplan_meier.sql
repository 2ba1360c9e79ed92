-- Kaplan-Meier survival at each exit time, computed directly per time.
WITH emp AS (SELECT DISTINCT * FROM employees), ev AS (SELECT DISTINCT * FROM workforce_events),
x AS (SELECT employee_id, event_date AS exit_date FROM ev WHERE event_type IN ('term_voluntary', 'term_involuntary')),
we AS (SELECT max(event_date) AS window_end FROM ev),
f AS (
  SELECT x.exit_date IS NOT NULL AS exited,
         round(date_diff('day', e.hire_date, coalesce(x.exit_date, we.window_end)) / 30.44, 1) AS t
  FROM emp e LEFT JOIN x ON x.employee_id = e.employee_id, we
),
times AS (SELECT DISTINCT t FROM f WHERE exited AND t IS NOT NULL),
pts AS (
  SELECT times.t,
         (SELECT count(*) FROM f WHERE f.t >= times.t) AS at_risk,
         (SELECT count(*) FROM f WHERE f.t = times.t AND f.exited) AS exits
  FROM times
)
SELECT a.t AS time_months, CAST(a.at_risk AS BIGINT) AS at_risk, CAST(a.exits AS BIGINT) AS exits,
       (SELECT product(1.0 - CAST(b.exits AS DOUBLE) / b.at_risk) FROM pts b WHERE b.t <= a.t) AS survival
FROM pts a
