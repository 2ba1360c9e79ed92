SELECT succession_id, employee_id, successor_readiness_count, is_critical_role,
       is_critical_role AND successor_readiness_count = 0 AS is_succession_risk
FROM (SELECT DISTINCT * FROM succession_plan) p
