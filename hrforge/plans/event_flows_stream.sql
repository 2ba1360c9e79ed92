-- The same monthly counts computed in one batch.
WITH ev AS (SELECT DISTINCT * FROM workforce_events WHERE event_date IS NOT NULL AND event_type IN ('hire', 'term_voluntary', 'term_involuntary'))
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start,
       CAST(count(*) FILTER (WHERE event_type = 'hire') AS BIGINT) AS hire_count,
       CAST(count(*) FILTER (WHERE event_type = 'term_voluntary') AS BIGINT) AS voluntary_term_count,
       CAST(count(*) FILTER (WHERE event_type = 'term_involuntary') AS BIGINT) AS involuntary_term_count
FROM ev GROUP BY 1
