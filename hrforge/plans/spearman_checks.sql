-- Rank correlations of the modal rating with termination, latest compa-ratio and regrettability.
WITH emp AS (SELECT DISTINCT * FROM employees), r AS (SELECT DISTINCT * FROM performance_ratings WHERE rating IS NOT NULL),
c AS (SELECT DISTINCT * FROM compensation), ev AS (SELECT DISTINCT * FROM workforce_events),
cnt AS (SELECT employee_id, rating, count(*) AS n FROM r GROUP BY 1, 2),
modes AS (SELECT employee_id, rating AS modal_rating FROM (
  SELECT employee_id, rating, row_number() OVER (PARTITION BY employee_id ORDER BY n DESC, rating ASC) rn FROM cnt) x WHERE rn = 1),
latest AS (SELECT employee_id, compa_ratio FROM (
  SELECT employee_id, compa_ratio, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, comp_id DESC) rn
  FROM c WHERE effective_date IS NOT NULL AND compa_ratio IS NOT NULL) x WHERE rn = 1),
terms AS (SELECT employee_id, event_type, is_regrettable FROM ev WHERE event_type IN ('term_voluntary', 'term_involuntary')),
frame AS (
  SELECT e.employee_id, m.modal_rating, l.compa_ratio,
         CASE WHEN t.employee_id IS NOT NULL THEN 1 ELSE 0 END AS is_terminated
  FROM emp e JOIN modes m ON m.employee_id = e.employee_id JOIN latest l ON l.employee_id = e.employee_id
  LEFT JOIN terms t ON t.employee_id = e.employee_id
),
pairs AS (
  SELECT 'terminated' AS pair, CAST(modal_rating AS DOUBLE) AS a, CAST(is_terminated AS DOUBLE) AS b FROM frame
  UNION ALL SELECT 'compa_ratio', modal_rating, compa_ratio FROM frame
  UNION ALL SELECT 'regrettable', modal_rating, CASE WHEN v.is_regrettable THEN 1.0 ELSE 0.0 END
    FROM frame JOIN terms v ON v.employee_id = frame.employee_id AND v.event_type = 'term_voluntary' AND v.is_regrettable IS NOT NULL
),
ranked AS (
  SELECT pair,
         rank() OVER (PARTITION BY pair ORDER BY a) + (count(*) OVER (PARTITION BY pair, a) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY pair ORDER BY b) + (count(*) OVER (PARTITION BY pair, b) - 1) / 2.0 AS rb
  FROM pairs
),
agg AS (
  SELECT pair, count(*) AS n,
         CASE WHEN count(*) >= 10 AND stddev_samp(ra) > 0 AND stddev_samp(rb) > 0 THEN covar_samp(ra, rb) / (stddev_samp(ra) * stddev_samp(rb)) END AS rho
  FROM ranked GROUP BY pair
)
SELECT pair, CAST(n AS BIGINT) AS n, rho,
       CASE WHEN abs(rho) < 1 THEN rho * sqrt((n - 2) / (1 - rho * rho)) END AS t_stat,
       CASE WHEN n < 10 THEN true
            WHEN pair = 'terminated' THEN coalesce(rho < -0.05, false)
            ELSE coalesce(rho > 0.05, false) END AS passed
FROM agg
