WITH ev AS (SELECT DISTINCT * FROM workforce_events WHERE event_date IS NOT NULL)
SELECT employee_id, event_date, CAST(count(*) AS BIGINT) AS event_count,
       coalesce(list_sort(list(event_type) FILTER (WHERE event_type IS NOT NULL)), []) AS event_types
FROM ev GROUP BY employee_id, event_date HAVING count(*) >= 2
