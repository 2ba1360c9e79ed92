-- Hires per calendar month from the raw event log; exact repeats once.
SELECT CAST(date_trunc('month', event_date) AS DATE) AS hire_month,
       CAST(count(*) AS BIGINT) AS hire_count
FROM (SELECT DISTINCT * FROM workforce_events) e
WHERE event_type = 'hire'
GROUP BY 1
