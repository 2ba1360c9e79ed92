-- The seven job columns, exact repeats once.
SELECT DISTINCT job_id, job_title, job_level, job_family, is_critical_role, skill_scarcity_tier, band_midpoint
FROM jobs
