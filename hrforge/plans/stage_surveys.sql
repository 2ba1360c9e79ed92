SELECT survey_id, employee_id, survey_date, enps_score, response_category,
       response_category = 'PROMOTER' AS is_promoter,
       response_category = 'DETRACTOR' AS is_detractor,
       response_category = 'PASSIVE' AS is_passive,
       engagement_score, manager_relationship_score
FROM (SELECT DISTINCT * FROM survey_responses) s
