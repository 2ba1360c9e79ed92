-- Profile of the 2024-07-01 features against a build for 2024-07-02, metric by metric.
WITH pa AS (
WITH f AS (
WITH emp AS (SELECT DISTINCT * FROM employees),
plan AS (SELECT DISTINCT * FROM succession_plan),
s AS (SELECT DISTINCT * FROM survey_responses),
j AS (SELECT DISTINCT * FROM jobs),
sig AS (
  SELECT employee_id,
         CAST(round(100.0 * (count(*) FILTER (WHERE response_category = 'PROMOTER') - count(*) FILTER (WHERE response_category = 'DETRACTOR')) / count(*)) AS BIGINT) AS enps,
         avg(engagement_score) AS engagement_score,
         avg(manager_relationship_score) AS manager_relationship_score
  FROM s WHERE survey_date <= DATE '2024-07-01'
  GROUP BY employee_id
)
SELECT e.employee_id, DATE '2024-07-01' AS snapshot_date,
       CAST(12 * (2024 - year(e.hire_date)) + 7 - month(e.hire_date) AS BIGINT) AS tenure_months,
       CAST(e.perf_tier AS VARCHAR) AS performance_tier,
       e.compa_ratio, j.is_critical_role,
       CAST(coalesce(p.successor_readiness_count, 0) AS BIGINT) AS successor_count,
       CAST(round(date_diff('day', e.birth_date, DATE '2024-07-01') / 365.25) AS BIGINT) AS age_at_window_close,
       e.gender, sig.enps, sig.engagement_score, sig.manager_relationship_score,
       coalesce(e.exit_type = 'term_voluntary' AND e.exit_date > DATE '2024-07-01' AND e.exit_date <= DATE '2025-07-01', false) AS voluntary_exit_label
FROM emp e
LEFT JOIN plan p ON p.employee_id = e.employee_id
LEFT JOIN sig ON sig.employee_id = e.employee_id
LEFT JOIN j ON j.job_id = e.job_id
WHERE e.hire_date <= DATE '2024-07-01' AND (e.exit_date IS NULL OR e.exit_date > DATE '2024-07-01')
  AND e.gender IS NOT NULL
)
SELECT 'attrition_features' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_count,
       min(snapshot_date) AS min_snapshot_date, max(snapshot_date) AS max_snapshot_date,
       CAST(count(*) FILTER (WHERE voluntary_exit_label) AS BIGINT) AS label_positive_count,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE voluntary_exit_label) AS DOUBLE) / count(*) END AS label_positive_rate,
       min(tenure_months) AS min_tenure_months, max(tenure_months) AS max_tenure_months,
       avg(tenure_months) AS avg_tenure_months, stddev_samp(tenure_months) AS std_tenure_months,
       min(compa_ratio) AS min_compa_ratio, max(compa_ratio) AS max_compa_ratio, avg(compa_ratio) AS avg_compa_ratio,
       stddev_samp(compa_ratio) AS std_compa_ratio,
       min(age_at_window_close) AS min_age, max(age_at_window_close) AS max_age, avg(age_at_window_close) AS avg_age,
       stddev_samp(age_at_window_close) AS std_age,
       CAST(count(*) FILTER (WHERE gender = 'M') AS BIGINT) AS count_gender_m,
       CAST(count(*) FILTER (WHERE gender = 'F') AS BIGINT) AS count_gender_f,
       CAST(count(*) FILTER (WHERE gender = 'NB') AS BIGINT) AS count_gender_nb,
       CAST(count(*) FILTER (WHERE is_critical_role) AS BIGINT) AS count_critical_role,
       min(successor_count) AS min_successor_count, max(successor_count) AS max_successor_count,
       avg(successor_count) AS avg_successor_count
FROM f
),
pb AS (
WITH f AS (
WITH emp AS (SELECT DISTINCT * FROM employees),
plan AS (SELECT DISTINCT * FROM succession_plan),
s AS (SELECT DISTINCT * FROM survey_responses),
j AS (SELECT DISTINCT * FROM jobs),
sig AS (
  SELECT employee_id,
         CAST(round(100.0 * (count(*) FILTER (WHERE response_category = 'PROMOTER') - count(*) FILTER (WHERE response_category = 'DETRACTOR')) / count(*)) AS BIGINT) AS enps,
         avg(engagement_score) AS engagement_score,
         avg(manager_relationship_score) AS manager_relationship_score
  FROM s WHERE survey_date <= DATE '2024-07-02'
  GROUP BY employee_id
)
SELECT e.employee_id, DATE '2024-07-02' AS snapshot_date,
       CAST(12 * (2024 - year(e.hire_date)) + 7 - month(e.hire_date) AS BIGINT) AS tenure_months,
       CAST(e.perf_tier AS VARCHAR) AS performance_tier,
       e.compa_ratio, j.is_critical_role,
       CAST(coalesce(p.successor_readiness_count, 0) AS BIGINT) AS successor_count,
       CAST(round(date_diff('day', e.birth_date, DATE '2024-07-02') / 365.25) AS BIGINT) AS age_at_window_close,
       e.gender, sig.enps, sig.engagement_score, sig.manager_relationship_score,
       coalesce(e.exit_type = 'term_voluntary' AND e.exit_date > DATE '2024-07-02' AND e.exit_date <= DATE '2025-07-02', false) AS voluntary_exit_label
FROM emp e
LEFT JOIN plan p ON p.employee_id = e.employee_id
LEFT JOIN sig ON sig.employee_id = e.employee_id
LEFT JOIN j ON j.job_id = e.job_id
WHERE e.hire_date <= DATE '2024-07-02' AND (e.exit_date IS NULL OR e.exit_date > DATE '2024-07-02')
  AND e.gender IS NOT NULL
)
SELECT 'attrition_features' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT employee_id) AS BIGINT) AS employee_count,
       min(snapshot_date) AS min_snapshot_date, max(snapshot_date) AS max_snapshot_date,
       CAST(count(*) FILTER (WHERE voluntary_exit_label) AS BIGINT) AS label_positive_count,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE voluntary_exit_label) AS DOUBLE) / count(*) END AS label_positive_rate,
       min(tenure_months) AS min_tenure_months, max(tenure_months) AS max_tenure_months,
       avg(tenure_months) AS avg_tenure_months, stddev_samp(tenure_months) AS std_tenure_months,
       min(compa_ratio) AS min_compa_ratio, max(compa_ratio) AS max_compa_ratio, avg(compa_ratio) AS avg_compa_ratio,
       stddev_samp(compa_ratio) AS std_compa_ratio,
       min(age_at_window_close) AS min_age, max(age_at_window_close) AS max_age, avg(age_at_window_close) AS avg_age,
       stddev_samp(age_at_window_close) AS std_age,
       CAST(count(*) FILTER (WHERE gender = 'M') AS BIGINT) AS count_gender_m,
       CAST(count(*) FILTER (WHERE gender = 'F') AS BIGINT) AS count_gender_f,
       CAST(count(*) FILTER (WHERE gender = 'NB') AS BIGINT) AS count_gender_nb,
       CAST(count(*) FILTER (WHERE is_critical_role) AS BIGINT) AS count_critical_role,
       min(successor_count) AS min_successor_count, max(successor_count) AS max_successor_count,
       avg(successor_count) AS avg_successor_count
FROM f
),
m AS (
  SELECT 'row_count' AS metric, CAST(pa.row_count AS DOUBLE) AS a_value, CAST(pb.row_count AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'employee_count' AS metric, CAST(pa.employee_count AS DOUBLE) AS a_value, CAST(pb.employee_count AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'label_positive_count' AS metric, CAST(pa.label_positive_count AS DOUBLE) AS a_value, CAST(pb.label_positive_count AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'min_tenure_months' AS metric, CAST(pa.min_tenure_months AS DOUBLE) AS a_value, CAST(pb.min_tenure_months AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'max_tenure_months' AS metric, CAST(pa.max_tenure_months AS DOUBLE) AS a_value, CAST(pb.max_tenure_months AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'min_age' AS metric, CAST(pa.min_age AS DOUBLE) AS a_value, CAST(pb.min_age AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'max_age' AS metric, CAST(pa.max_age AS DOUBLE) AS a_value, CAST(pb.max_age AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'count_gender_m' AS metric, CAST(pa.count_gender_m AS DOUBLE) AS a_value, CAST(pb.count_gender_m AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'count_gender_f' AS metric, CAST(pa.count_gender_f AS DOUBLE) AS a_value, CAST(pb.count_gender_f AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'count_gender_nb' AS metric, CAST(pa.count_gender_nb AS DOUBLE) AS a_value, CAST(pb.count_gender_nb AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'count_critical_role' AS metric, CAST(pa.count_critical_role AS DOUBLE) AS a_value, CAST(pb.count_critical_role AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'min_successor_count' AS metric, CAST(pa.min_successor_count AS DOUBLE) AS a_value, CAST(pb.min_successor_count AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'max_successor_count' AS metric, CAST(pa.max_successor_count AS DOUBLE) AS a_value, CAST(pb.max_successor_count AS DOUBLE) AS b_value, 'exact' AS rule FROM pa, pb
  UNION ALL SELECT 'min_snapshot_date', CAST(date_diff('day', DATE '1970-01-01', pa.min_snapshot_date) AS DOUBLE), CAST(date_diff('day', DATE '1970-01-01', pb.min_snapshot_date) AS DOUBLE), 'date' FROM pa, pb
  UNION ALL SELECT 'max_snapshot_date', CAST(date_diff('day', DATE '1970-01-01', pa.max_snapshot_date) AS DOUBLE), CAST(date_diff('day', DATE '1970-01-01', pb.max_snapshot_date) AS DOUBLE), 'date' FROM pa, pb
  UNION ALL SELECT 'label_positive_rate', CAST(pa.label_positive_rate AS DOUBLE), CAST(pb.label_positive_rate AS DOUBLE), 'relative' FROM pa, pb
  UNION ALL SELECT 'avg_tenure_months', CAST(pa.avg_tenure_months AS DOUBLE), CAST(pb.avg_tenure_months AS DOUBLE), 'relative' FROM pa, pb
  UNION ALL SELECT 'std_tenure_months', CAST(pa.std_tenure_months AS DOUBLE), CAST(pb.std_tenure_months AS DOUBLE), 'relative' FROM pa, pb
  UNION ALL SELECT 'min_compa_ratio', CAST(pa.min_compa_ratio AS DOUBLE), CAST(pb.min_compa_ratio AS DOUBLE), 'relative' FROM pa, pb
  UNION ALL SELECT 'max_compa_ratio', CAST(pa.max_compa_ratio AS DOUBLE), CAST(pb.max_compa_ratio AS DOUBLE), 'relative' FROM pa, pb
  UNION ALL SELECT 'avg_compa_ratio', CAST(pa.avg_compa_ratio AS DOUBLE), CAST(pb.avg_compa_ratio AS DOUBLE), 'relative' FROM pa, pb
  UNION ALL SELECT 'std_compa_ratio', CAST(pa.std_compa_ratio AS DOUBLE), CAST(pb.std_compa_ratio AS DOUBLE), 'relative' FROM pa, pb
  UNION ALL SELECT 'avg_age', CAST(pa.avg_age AS DOUBLE), CAST(pb.avg_age AS DOUBLE), 'relative' FROM pa, pb
  UNION ALL SELECT 'std_age', CAST(pa.std_age AS DOUBLE), CAST(pb.std_age AS DOUBLE), 'relative' FROM pa, pb
  UNION ALL SELECT 'avg_successor_count', CAST(pa.avg_successor_count AS DOUBLE), CAST(pb.avg_successor_count AS DOUBLE), 'relative' FROM pa, pb
)
SELECT metric, a_value, b_value, rule,
       CASE WHEN rule = 'relative' THEN
              (a_value IS NULL AND b_value IS NULL) OR (coalesce(a_value, 0) = 0 AND coalesce(b_value, 0) = 0)
              OR abs(coalesce(a_value, 0) - coalesce(b_value, 0)) / greatest(abs(coalesce(a_value, 0)), 1e-12) < 0.001
            ELSE a_value IS NOT DISTINCT FROM b_value END AS passed
FROM m
