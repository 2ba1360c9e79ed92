WITH ev AS (SELECT DISTINCT * FROM workforce_events), emp AS (SELECT DISTINCT * FROM employees)
SELECT ev.event_id, ev.employee_id, ev.event_date, ev.event_type, ev.is_regrettable,
       ev.event_type = 'term_voluntary' AS is_voluntary_term,
       ev.event_type = 'term_involuntary' AS is_involuntary_term,
       ev.event_type IN ('term_voluntary', 'term_involuntary') AS is_any_term,
       ev.event_type = 'hire' AS is_hire,
       e.dept_id, e.job_id, e.location_id, e.gender, e.perf_tier AS performance_tier
FROM ev LEFT JOIN emp e ON e.employee_id = ev.employee_id
