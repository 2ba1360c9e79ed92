-- The same per-employee signals computed in one batch.
WITH s AS (SELECT DISTINCT * FROM survey_responses)
SELECT employee_id, CAST(count(*) AS BIGINT) AS responses,
       CAST(round(100.0 * (count(*) FILTER (WHERE response_category = 'PROMOTER') - count(*) FILTER (WHERE response_category = 'DETRACTOR')) / count(*)) AS BIGINT) AS enps,
       avg(engagement_score) AS engagement_score, avg(manager_relationship_score) AS manager_relationship_score,
       max(survey_date) AS last_survey_date
FROM s GROUP BY employee_id
