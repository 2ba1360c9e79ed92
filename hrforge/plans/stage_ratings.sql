SELECT rating_id, employee_id, review_date, review_cycle, rating AS performance_rating, potential_flag
FROM (SELECT DISTINCT * FROM performance_ratings) r
