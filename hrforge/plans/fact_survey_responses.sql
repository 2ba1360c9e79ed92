WITH s AS (SELECT DISTINCT * FROM survey_responses), emp AS (SELECT DISTINCT * FROM employees)
SELECT s.survey_id, s.employee_id, s.survey_date, s.enps_score, s.response_category,
       s.response_category = 'PROMOTER' AS is_promoter,
       s.response_category = 'DETRACTOR' AS is_detractor,
       s.response_category = 'PASSIVE' AS is_passive,
       e.dept_id, e.location_id, e.gender, s.engagement_score, s.manager_relationship_score
FROM s LEFT JOIN emp e ON e.employee_id = s.employee_id
