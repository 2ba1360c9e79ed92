WITH s AS (SELECT DISTINCT * FROM survey_responses), r AS (SELECT DISTINCT * FROM performance_ratings),
c AS (SELECT DISTINCT * FROM compensation), emp AS (SELECT DISTINCT * FROM employees), j AS (SELECT DISTINCT * FROM jobs),
x AS (
  SELECT 'survey_responses' AS source, survey_id AS record_id, response_category AS stored,
         CASE WHEN enps_score >= 9 THEN 'PROMOTER' WHEN enps_score >= 7 THEN 'PASSIVE' WHEN enps_score IS NOT NULL THEN 'DETRACTOR' END AS expected
  FROM s
  UNION ALL
  SELECT 'performance_ratings', rating_id, potential_flag,
         CASE WHEN rating IN (4, 5) THEN 'HIGH' WHEN rating = 3 THEN 'MID' WHEN rating IN (1, 2) THEN 'LOW' END
  FROM r
  UNION ALL
  SELECT 'compensation', c.comp_id, c.pay_band_id, 'BAND_' || j.job_level
  FROM c JOIN emp e ON e.employee_id = c.employee_id LEFT JOIN j ON j.job_id = e.job_id
)
SELECT * FROM x WHERE stored IS NOT NULL AND expected IS NOT NULL AND stored <> expected
