-- Type 2 history: a version starts where tracked values differ from the key's previous applied load.
WITH u AS (SELECT DISTINCT * FROM employee_updates),
loads AS (
  SELECT extracted_at AS load_at, employee_id, first_name, last_name, email, hire_date, gender, birth_date, age_at_hire, job_id,
         coalesce(dept_id, '__NO_DEPT__') AS dept_id_safe, coalesce(manager_id, '__NO_MGR__') AS manager_id_safe,
         coalesce(location_id, '__NO_LOC__') AS location_id_safe
  FROM u
),
ok AS (SELECT load_at, employee_id FROM loads GROUP BY 1, 2 HAVING count(*) = 1),
l AS (SELECT loads.* FROM loads JOIN ok USING (load_at, employee_id)),
c AS (
  SELECT *, lag(job_id) OVER w AS pj, lag(dept_id_safe) OVER w AS pd, lag(manager_id_safe) OVER w AS pm,
         lag(location_id_safe) OVER w AS pl, row_number() OVER w AS rn
  FROM l WINDOW w AS (PARTITION BY employee_id ORDER BY load_at)
),
v AS (
  SELECT * FROM c WHERE rn = 1 OR job_id IS DISTINCT FROM pj OR dept_id_safe <> pd OR manager_id_safe <> pm OR location_id_safe <> pl
),
hist AS (
  SELECT employee_id, first_name, last_name, email, hire_date, gender, birth_date, age_at_hire, job_id, dept_id_safe,
         manager_id_safe, location_id_safe, load_at AS valid_from,
         coalesce(lead(load_at) OVER (PARTITION BY employee_id ORDER BY load_at), TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
  FROM v
)
SELECT * FROM hist
