-- Yearly exit rates per tenure band against the band's average monthly headcount, from a months x employees join.
WITH emp AS (SELECT DISTINCT * FROM employees WHERE hire_date IS NOT NULL),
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
stock AS (
  SELECT months.m,
         CASE WHEN months.m < CAST(e.hire_date + INTERVAL 12 MONTH AS DATE) THEN '<1y'
              WHEN months.m < CAST(e.hire_date + INTERVAL 24 MONTH AS DATE) THEN '1-2y'
              WHEN months.m < CAST(e.hire_date + INTERVAL 60 MONTH AS DATE) THEN '2-5y' ELSE '5y+' END AS tenure_band
  FROM months JOIN emp e ON e.hire_date <= months.m AND (e.exit_date IS NULL OR e.exit_date > months.m)
),
ny AS (SELECT CAST(year(m) AS BIGINT) AS year, count(*) AS n FROM months GROUP BY 1),
hc AS (SELECT CAST(year(m) AS BIGINT) AS year, tenure_band, count(*) AS hc FROM stock GROUP BY 1, 2),
ex AS (
  SELECT CAST(year(exit_date) AS BIGINT) AS year,
         CASE WHEN exit_date < CAST(hire_date + INTERVAL 12 MONTH AS DATE) THEN '<1y'
              WHEN exit_date < CAST(hire_date + INTERVAL 24 MONTH AS DATE) THEN '1-2y'
              WHEN exit_date < CAST(hire_date + INTERVAL 60 MONTH AS DATE) THEN '2-5y' ELSE '5y+' END AS tenure_band,
         count(*) FILTER (WHERE exit_type = 'term_voluntary') AS v,
         count(*) FILTER (WHERE exit_type = 'term_involuntary') AS i
  FROM emp
  WHERE exit_date IS NOT NULL AND exit_type IN ('term_voluntary', 'term_involuntary')
    AND CAST(date_trunc('month', exit_date) AS DATE) IN (SELECT m FROM months)
  GROUP BY 1, 2
),
cells AS (
  SELECT coalesce(hc.year, ex.year) AS year, coalesce(hc.tenure_band, ex.tenure_band) AS tenure_band,
         coalesce(hc.hc, 0) AS hc, coalesce(ex.v, 0) AS v, coalesce(ex.i, 0) AS i
  FROM hc FULL JOIN ex ON hc.year = ex.year AND hc.tenure_band = ex.tenure_band
)
SELECT cells.year, tenure_band, CAST(hc AS DOUBLE) / ny.n AS avg_headcount, CAST(v AS BIGINT) AS voluntary_exits,
       CAST(i AS BIGINT) AS involuntary_exits,
       CASE WHEN hc > 0 THEN v / (CAST(hc AS DOUBLE) / ny.n) END AS voluntary_rate,
       CASE WHEN hc > 0 THEN i / (CAST(hc AS DOUBLE) / ny.n) END AS involuntary_rate
FROM cells JOIN ny ON ny.year = cells.year
