SELECT comp_id, employee_id, effective_date, salary, currency, pay_band_id, compa_ratio
FROM (SELECT DISTINCT * FROM compensation) c
