WITH ev AS (SELECT DISTINCT * FROM workforce_events), emp AS (SELECT DISTINCT * FROM employees),
ebh AS (SELECT ev.employee_id FROM ev JOIN emp e ON e.employee_id = ev.employee_id WHERE ev.event_date < e.hire_date),
sde AS (SELECT employee_id FROM ev WHERE event_date IS NOT NULL GROUP BY employee_id, event_date HAVING count(*) >= 2),
orph AS (SELECT DISTINCT employee_id FROM ev WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM emp)),
uah AS (SELECT employee_id FROM emp WHERE age_at_hire < 18 OR coalesce(date_diff('day', birth_date, hire_date) < 6574, false)),
c AS (
  SELECT 'events_before_hire' AS "check", employee_id FROM ebh
  UNION ALL SELECT 'same_day_events', employee_id FROM sde
  UNION ALL SELECT 'orphan_events', employee_id FROM orph
  UNION ALL SELECT 'under_age_hires', employee_id FROM uah
), names AS (SELECT * FROM (VALUES ('events_before_hire'), ('same_day_events'), ('orphan_events'), ('under_age_hires')) v("check"))
SELECT names."check", CAST(count(c.employee_id) AS BIGINT) AS violations,
       coalesce(list_slice(list_sort(list(DISTINCT c.employee_id) FILTER (WHERE c.employee_id IS NOT NULL)), 1, 5), []) AS sample_keys,
       count(c.employee_id) = 0 AS passed
FROM names LEFT JOIN c ON c."check" = names."check"
GROUP BY names."check"
