"""Pay equity: how far pay differs by gender, as such and at equal jobs and performance."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrforge.operators.joins import latest_per_key
from hrforge.operators.regression import least_squares
from hrforge.plans.pay import current_pay

BASE, OTHERS = "M", ["F", "NB"]
RESULT = "spec bigint, gender_term string, coefficient double, std_error double, p_value double, pay_gap double, sample_size bigint, r_squared double"


def pay_sample(employees: DataFrame, compensation: DataFrame, jobs: DataFrame, ratings: DataFrame) -> DataFrame:
    """gender, job_level, job_family, rating and log_salary of the current employees that have them all: the
    latest known salary (above 0), the current job and the latest dated rating."""
    staff = employees.where(F.col("exit_date").isNull() & F.col("gender").isin(BASE, *OTHERS)).select("employee_id", "gender", "job_id")
    pay = current_pay(compensation).where((F.col("salary") > 0) & (F.col("salary") < float("inf"))).select("employee_id", F.ln("salary").alias("log_salary"))
    rated = latest_per_key(ratings.distinct(), ["employee_id"], ["review_date", "rating_id"], ["rating"], require=["rating"])
    graded = jobs.where("job_level IS NOT NULL AND job_family IS NOT NULL").select("job_id", "job_level", "job_family").distinct()
    return staff.join(pay, "employee_id").join(rated, "employee_id").join(graded, "job_id")


def pay_equity_regression(employees: DataFrame, compensation: DataFrame, jobs: DataFrame, ratings: DataFrame) -> DataFrame:
    """The pay gap of each gender against men from three regressions of log salary on the same sample: on gender
    alone, with job level and family, and with the latest rating besides. pay_gap is the difference as a share
    of men's pay. What the sample doesn't determine, such as the gap of a gender nobody has, is NULL."""
    keys = ["gender", "job_level", "job_family", "rating"]
    cells = pay_sample(employees, compensation, jobs, ratings).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("log_salary").alias("mean"), (F.var_pop("log_salary") * F.count(F.lit(1))).alias("spread")
    ).collect()  # as many as there are combinations of gender, level, family and rating
    column = lambda name: np.array([c[name] for c in cells], float)
    is_one_of = lambda name, values: [np.array([c[name] == v for c in cells], float) for v in values]
    gender = [np.ones(len(cells)), *is_one_of("gender", OTHERS)]
    job = [d for name in ("job_level", "job_family") for d in is_one_of(name, sorted({c[name] for c in cells}))]
    rows, known = [], lambda x: None if math.isnan(x) else float(x)
    for spec, terms in enumerate((gender, gender + job, [*gender, *job, column("rating")]), 1):
        fit = least_squares(np.stack(terms, axis=1), column("n"), column("mean"), column("spread"))
        for i, term in enumerate(OTHERS, 1):
            b = fit.coefficients[i]
            rows.append((spec, term, known(b), known(fit.errors[i]), known(fit.p_values[i]), known(np.expm1(b)), fit.rows, known(fit.r_squared)))
    return employees.sparkSession.createDataFrame(rows, RESULT)
