"""The grouped regression against a direct one over all rows, on small invented samples."""

import datetime as dt
import math

import numpy as np
import pytest

from hrforge.operators.regression import t_test
from hrforge.plans.equity import pay_equity_regression
from hrforge.plans.staging import stage
from hrforge.sources.schemas import RAW_SCHEMAS
from tests.fixtures import JOBS, employee

# Two-sided 5 % points of Student's distribution from the usual tables.
@pytest.mark.parametrize(("freedom", "point"), [(1, 12.706), (5, 2.571), (30, 2.042), (1000, 1.962)])
def test_student_distribution(freedom, point):
    assert abs(t_test(point, freedom) - 0.05) < 2e-4
    assert t_test(0.0, freedom) == 1.0 and t_test(math.inf, freedom) == 0.0


@pytest.mark.parametrize("genders", [["M", "F", "NB"], ["M", "F"], ["F", "NB"], []])
def test_pay_gap_equals_direct_regression(spark, genders):
    rng = np.random.default_rng(len(genders))
    jobs = [dict(JOBS[0], job_id=f"J{i}", job_level=f"L{i % 3}", job_family=f"F{i % 4}") for i in range(12)]
    staff, pay, ratings, sample = [], [], [], []
    for i in range(200 if genders else 0):
        gender, job, rating = rng.choice(genders), int(rng.integers(12)), int(rng.integers(1, 6))
        salary = float(np.exp(11 + 0.1 * (job % 3) - 0.05 * (gender == "F") + 0.02 * rating + rng.normal() * 0.1))
        staff.append(employee(f"E{i}", "2020-01-01", gender=str(gender), job_id=f"J{job}"))
        pay.append((f"C{i}", f"E{i}", dt.date(2024, 1, 1), salary, "USD", "B", 1.0))
        ratings += [(f"R{i}", f"E{i}", dt.date(2024, 1, 1), "MID", rating, None), (f"Q{i}", f"E{i}", dt.date(2023, 1, 1), "MID", 1, None)]
        sample.append((gender, job, rating, math.log(salary)))
    staff += [employee("X1", "2020-01-01", gender="m"), employee("X2", "2020-01-01", "2024-01-01", "term_voluntary"), employee("X3", "2020-01-01")]
    frame = lambda rows, t: spark.createDataFrame([tuple(r.values()) if isinstance(r, dict) else r for r in rows], RAW_SCHEMAS[t])
    out = pay_equity_regression(stage(frame(staff, "employees"), "stage_employees"), frame(pay, "compensation"), frame(jobs, "jobs"), frame(ratings, "performance_ratings"))
    out = {(r["spec"], r["gender_term"]): r for r in out.collect()}
    assert len(out) == 6 and {r["sample_size"] for r in out.values()} == {len(sample)}
    if "M" not in genders:
        assert all(r["coefficient"] is None and r["pay_gap"] is None for r in out.values())
        return
    y = np.array([s[3] for s in sample])
    terms = [np.ones(len(y)), *[np.array([s[0] == g for s in sample], float) for g in genders[1:]]]
    for spec in (1, 2, 3):
        if spec == 2:  # another base level and family than the first
            terms += [np.array([s[1] % m == k for s in sample], float) for m in (3, 4) for k in range(m - 1)]
        terms += [np.array([s[2] for s in sample], float)] if spec == 3 else []
        x = np.stack(terms, axis=1)
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        left = ((y - x @ b) ** 2).sum()
        errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * left / (len(y) - x.shape[1]))
        for i, g in enumerate(genders[1:], 1):
            r = out[spec, g]
            assert np.allclose([r["coefficient"], r["std_error"], r["pay_gap"], r["r_squared"]], [b[i], errors[i], math.exp(b[i]) - 1, 1 - left / ((y - y.mean()) ** 2).sum()], rtol=1e-8)
            assert abs(r["p_value"] - t_test(b[i] / errors[i], len(y) - x.shape[1])) < 1e-9
    assert ("NB" in genders) == (out[1, "NB"]["coefficient"] is not None)
