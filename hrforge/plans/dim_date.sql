-- Daily calendar 2020-01-01 to 2026-12-31 with the observation window of the event log.
WITH win AS (
  SELECT CAST(date_trunc('month', min(CASE WHEN event_type = 'hire' THEN event_date END)) AS DATE) AS ws,
         last_day(max(event_date)) AS we
  FROM workforce_events
), days AS (
  SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
)
SELECT date_day,
       CAST(year(date_day) AS BIGINT) AS year,
       CAST(quarter(date_day) AS BIGINT) AS quarter_of_year,
       CAST(month(date_day) AS BIGINT) AS month_of_year,
       CAST(date_trunc('month', date_day) AS DATE) AS month_start,
       CAST(date_trunc('quarter', date_day) AS DATE) AS quarter_start,
       CAST(date_trunc('year', date_day) AS DATE) AS year_start,
       strftime(date_day, '%b %Y') AS month_label,
       CAST(year(date_day) AS VARCHAR) || '-Q' || CAST(quarter(date_day) AS VARCHAR) AS quarter_label,
       CAST(dayofweek(date_day) + 1 AS BIGINT) AS day_of_week,
       strftime(date_day, '%A') AS day_name,
       dayofweek(date_day) IN (0, 6) AS is_weekend,
       date_day BETWEEN ws AND we AS is_in_observation_window,
       ws AS observation_window_start,
       we AS observation_window_end
FROM days, win
