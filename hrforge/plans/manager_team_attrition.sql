-- Team size on 2024-07-01 and voluntary exits of that team in the next twelve months.
WITH emp AS (SELECT DISTINCT * FROM employees),
act AS (SELECT * FROM emp WHERE hire_date <= DATE '2024-07-01' AND (exit_date IS NULL OR exit_date > DATE '2024-07-01')),
t AS (
  SELECT manager_id, count(*) AS team_size,
         count(*) FILTER (WHERE exit_type = 'term_voluntary' AND exit_date > DATE '2024-07-01' AND exit_date <= DATE '2025-07-01') AS v
  FROM act WHERE manager_id IS NOT NULL GROUP BY manager_id
)
SELECT manager_id, CAST(team_size AS BIGINT) AS team_size, CAST(v AS BIGINT) AS voluntary_exits_12m,
       CAST(v AS DOUBLE) / team_size AS exit_rate,
       manager_id IN (SELECT employee_id FROM act) AS manager_active
FROM t
