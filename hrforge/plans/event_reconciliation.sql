WITH emp AS (SELECT DISTINCT * FROM employees),
e AS (
  SELECT employee_id, 'hire' AS event_type, hire_date AS d FROM emp WHERE hire_date >= DATE '2021-01-01'
  UNION ALL SELECT employee_id, exit_type, exit_date FROM emp WHERE exit_date IS NOT NULL
), ee AS (SELECT DISTINCT * FROM e WHERE d IS NOT NULL AND event_type IN ('hire', 'term_voluntary', 'term_involuntary')),
rr AS (SELECT DISTINCT employee_id, event_type, event_date AS d FROM (SELECT DISTINCT * FROM workforce_events) w
       WHERE event_date IS NOT NULL AND event_type IN ('hire', 'term_voluntary', 'term_involuntary')),
keys AS (SELECT employee_id, event_type FROM ee UNION SELECT employee_id, event_type FROM rr),
agg AS (
  SELECT k.employee_id, k.event_type,
         (SELECT min(d) FROM ee WHERE ee.employee_id = k.employee_id AND ee.event_type = k.event_type) AS expected_date,
         (SELECT min(d) FROM rr WHERE rr.employee_id = k.employee_id AND rr.event_type = k.event_type) AS recorded_date,
         EXISTS (SELECT 1 FROM ee JOIN rr USING (employee_id, event_type, d)
                 WHERE ee.employee_id = k.employee_id AND ee.event_type = k.event_type) AS shared
  FROM keys k
)
SELECT employee_id, event_type,
       CASE WHEN recorded_date IS NULL THEN 'missing' WHEN expected_date IS NULL THEN 'extra' ELSE 'date_mismatch' END AS status,
       expected_date, recorded_date, CAST(date_diff('day', expected_date, recorded_date) AS BIGINT) AS day_gap
FROM agg WHERE NOT shared
