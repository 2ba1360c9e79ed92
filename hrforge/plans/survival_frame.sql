WITH emp AS (SELECT DISTINCT * FROM employees), ev AS (SELECT DISTINCT * FROM workforce_events),
x AS (SELECT employee_id, event_date AS exit_date FROM ev WHERE event_type IN ('term_voluntary', 'term_involuntary')),
we AS (SELECT max(event_date) AS window_end FROM ev)
SELECT e.employee_id, e.hire_date, x.exit_date, x.exit_date IS NOT NULL AS exited,
       round(date_diff('day', e.hire_date, coalesce(x.exit_date, we.window_end)) / 30.44, 1) AS time_months
FROM emp e LEFT JOIN x ON x.employee_id = e.employee_id, we
