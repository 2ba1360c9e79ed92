WITH ev AS (SELECT DISTINCT * FROM workforce_events), emp AS (SELECT DISTINCT * FROM employees)
SELECT ev.event_id, ev.employee_id, ev.event_type, ev.event_date, e.hire_date,
       CAST(date_diff('day', ev.event_date, e.hire_date) AS BIGINT) AS days_before
FROM ev JOIN emp e ON e.employee_id = ev.employee_id
WHERE ev.event_date < e.hire_date
