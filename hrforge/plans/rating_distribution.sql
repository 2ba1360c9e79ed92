-- Share of employees at each modal rating 1-5; ties go to the lowest rating.
WITH r AS (SELECT DISTINCT * FROM performance_ratings WHERE rating IS NOT NULL),
cnt AS (SELECT employee_id, rating, count(*) AS n FROM r GROUP BY 1, 2),
modes AS (SELECT employee_id, rating FROM (
  SELECT employee_id, rating, row_number() OVER (PARTITION BY employee_id ORDER BY n DESC, rating ASC) rn FROM cnt) x WHERE rn = 1),
k AS (SELECT rating, count(*) AS n FROM modes GROUP BY 1),
sup AS (SELECT CAST(i AS BIGINT) AS rating FROM range(1, 6) t(i))
SELECT sup.rating, CAST(coalesce(k.n, 0) AS BIGINT) AS employee_count,
       CAST(coalesce(k.n, 0) AS DOUBLE) / (SELECT count(*) FROM modes) AS share
FROM sup LEFT JOIN k ON k.rating = sup.rating
