-- Quarterly eNPS per department from raw scores.
WITH s AS (SELECT DISTINCT * FROM survey_responses), emp AS (SELECT DISTINCT * FROM employees),
f AS (SELECT s.*, e.dept_id FROM s LEFT JOIN emp e ON e.employee_id = s.employee_id)
SELECT CAST(date_trunc('quarter', survey_date) AS DATE) AS quarter_start, dept_id,
       CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE enps_score >= 9) AS BIGINT) AS promoters,
       CAST(count(*) FILTER (WHERE enps_score <= 6) AS BIGINT) AS detractors,
       CAST(100.0 * (count(*) FILTER (WHERE enps_score >= 9) - count(*) FILTER (WHERE enps_score <= 6)) AS DOUBLE) / count(*) AS enps
FROM f GROUP BY 1, 2
