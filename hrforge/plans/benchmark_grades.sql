-- Grades of the headline metrics against their targets.
WITH m AS (
WITH ev AS (SELECT DISTINCT * FROM workforce_events), emp AS (SELECT DISTINCT * FROM employees),
s AS (SELECT DISTINCT * FROM survey_responses), c AS (SELECT DISTINCT * FROM compensation),
latest AS (SELECT employee_id, compa_ratio FROM (
  SELECT employee_id, compa_ratio, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) rn
  FROM c WHERE effective_date IS NOT NULL AND compa_ratio IS NOT NULL) x WHERE rn = 1),
spans AS (SELECT manager_id, count(*) AS n FROM emp WHERE manager_id IS NOT NULL GROUP BY 1)
SELECT 'annual_attrition' AS metric,
       CAST((SELECT count(*) FROM ev WHERE event_type IN ('term_voluntary', 'term_involuntary')) AS DOUBLE)
         / (SELECT count(*) FROM emp) / 3.0 AS value
UNION ALL
SELECT 'regrettable_share', coalesce((SELECT CAST(count(*) FILTER (WHERE is_regrettable) AS DOUBLE) / count(*)
                                     FROM ev WHERE event_type = 'term_voluntary' AND is_regrettable IS NOT NULL HAVING count(*) > 0), 0.0)
UNION ALL
SELECT 'enps', (SELECT 100.0 * (count(*) FILTER (WHERE enps_score >= 9) - count(*) FILTER (WHERE enps_score <= 6)) / count(*) FROM s)
UNION ALL
SELECT 'compa_ratio_mean', (SELECT avg(compa_ratio) FROM latest)
UNION ALL
SELECT 'compa_ratio_std', (SELECT stddev_samp(compa_ratio) FROM latest)
UNION ALL
SELECT 'span_of_control', coalesce((SELECT avg(n) FROM spans), 0.0)

), t AS (
  SELECT * FROM (VALUES ('annual_attrition', 0.145, 0.03), ('regrettable_share', 0.30, 0.05), ('enps', 34.0, 5.0),
    ('compa_ratio_mean', 1.00, 0.05), ('compa_ratio_std', 0.10, 0.03), ('span_of_control', 6.5, NULL)) v(metric, target, tolerance)
)
SELECT m.metric, m.value, CAST(t.target AS DOUBLE) AS target, CAST(t.tolerance AS DOUBLE) AS tolerance,
       CASE WHEN t.tolerance IS NOT NULL THEN abs(m.value - t.target) END::DOUBLE AS gap,
       CASE WHEN t.tolerance IS NULL THEN 'INFO'
            WHEN abs(m.value - t.target) <= 0.8 * t.tolerance THEN 'PASS'
            WHEN abs(m.value - t.target) <= t.tolerance THEN 'WARN' ELSE 'FAIL' END AS verdict,
       CASE WHEN t.tolerance IS NULL THEN true ELSE abs(m.value - t.target) <= t.tolerance END AS passed
FROM m JOIN t ON t.metric = m.metric
