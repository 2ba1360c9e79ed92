"""Pay history: the pay in force at each month start, the latest known pay, compa-ratio against a
growing market midpoint, and salary roll-forward through raises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrforge.functions import dates
from hrforge.functions.codes import pay_band
from hrforge.operators.joins import latest_per_key, lookup_join
from hrforge.operators.stock import active_months

MARKET_GROWTH = 0.03


def current_pay(compensation: DataFrame) -> DataFrame:
    """Latest effective date per employee, and separately the salary and compa-ratio of the
    latest-dated record carrying a value (ties to the greatest ``comp_id``). One aggregate."""
    pay = compensation.distinct().filter(F.col("effective_date").isNotNull())
    order = F.struct("effective_date", "comp_id")

    def latest(value: str) -> Column:
        return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order)).alias(value)

    return pay.groupBy("employee_id").agg(
        F.max("effective_date").alias("last_effective_date"), latest("salary"), latest("compa_ratio")
    )


def latest_compa_ratio(compensation: DataFrame) -> DataFrame:
    """Per employee, the compa-ratio of the latest-dated record among those with both a date and a
    ratio (ties to the greatest ``comp_id``)."""
    return latest_per_key(
        compensation.distinct(), ["employee_id"], ["effective_date", "comp_id"], ["compa_ratio"],
        require=["compa_ratio"],
    )


def pay_periods(compensation: DataFrame, first_month: Column, last_month: Column) -> DataFrame:
    """(employee_id, periods): for every window month start from which another record is in force, that month
    start and the record, in order. The record is the latest by ``effective_date`` on or before that day, ties to
    the greatest ``comp_id``; an employee has at most one period for each month of the window."""
    begins = F.greatest(dates.next_month_start("effective_date"), first_month)
    record = F.struct("effective_date", "comp_id", "salary", "compa_ratio")
    best = compensation.filter(F.col("effective_date").isNotNull()).groupBy("employee_id", begins.alias("begins")).agg(F.max(record).alias("record"))
    return best.filter(F.col("begins") <= last_month).groupBy("employee_id").agg(
        F.sort_array(F.collect_list(F.struct("begins", "record"))).alias("periods")
    )


def salary_as_of(employees: DataFrame, compensation: DataFrame, first_month: Column, last_month: Column) -> DataFrame:
    """One row per employee row active at each window month start with the pay record in force then
    (NULLs when none).

    Employees meet their pay periods once, and months are spread out only after that join. Its sides grow with
    the number of employees, so neither is sent whole to every machine."""
    months = active_months(employees, "hire_date", "exit_date", first_month, last_month)
    periods = pay_periods(compensation.distinct(), first_month, last_month).hint("merge")
    rows = employees.select("employee_id", months.alias("months")).join(periods, "employee_id", "left")
    rows = rows.select("employee_id", "periods", F.explode("months").alias("month_start"))
    begun = F.filter("periods", lambda p: p["begins"] <= F.col("month_start"))
    rows = rows.select("month_start", "employee_id", F.try_element_at(begun, F.lit(-1))["record"].alias("record"))
    return rows.select("month_start", "employee_id", *[F.col(f"record.{c}").alias(c) for c in ("comp_id", "effective_date", "salary", "compa_ratio")])


def market_compa_ratio(compensation: DataFrame, employees: DataFrame, jobs: DataFrame, growth: float = MARKET_GROWTH) -> DataFrame:
    """salary / (band midpoint x (1 + growth) ^ (years since hire)), to four decimals, next to the
    stored compa-ratio. The midpoint comes from the jobs whose ``BAND_<level>`` is the record's band."""
    bands = jobs.distinct().groupBy(pay_band("job_level").alias("pay_band_id")).agg(F.max("band_midpoint").alias("_mid"))
    pay = lookup_join(compensation.distinct(), bands, "pay_band_id")
    pay = pay.join(employees.distinct().select("employee_id", "hire_date"), "employee_id", "left")
    years = F.datediff("effective_date", "hire_date") / F.lit(365.25)
    market = F.round(F.col("salary") / (F.col("_mid") * F.pow(F.lit(1.0 + growth), years)), 4)
    return pay.select(
        "comp_id", "employee_id", "effective_date",
        F.col("compa_ratio").alias("stored_compa_ratio"),
        market.alias("market_compa_ratio"),
        (F.col("compa_ratio") - market).alias("difference"),
    )


def round_to_hundred(x: Column) -> Column:
    return F.round(x / F.lit(100.0)) * F.lit(100.0)


def salary_roll(compensation: DataFrame, employees: DataFrame, jobs: DataFrame) -> DataFrame:
    """Roll each employee's starting salary forward through the raises recorded in the pay history,
    rounding to the nearest hundred at every step, and set it next to the recorded salary.

    The start is the band midpoint of the employee's current job times the compa-ratio of the first
    record; the raise at each later record is its salary over the previous one. Rounding at every step
    makes the roll a sequential fold over one employee's records, done with ``aggregate`` over that
    employee's dated records, which number one per anniversary plus corrections.
    """
    pay = compensation.distinct().filter(
        F.col("effective_date").isNotNull() & F.col("salary").isNotNull() & (F.col("salary") > 0)
    )
    w = Window.partitionBy("employee_id").orderBy("effective_date", "comp_id")
    steps = pay.select(
        "employee_id", "comp_id", "effective_date", "salary", "compa_ratio",
        (F.col("salary") / F.lag("salary").over(w) - F.lit(1.0)).alias("raise_pct"),
    )
    mid = lookup_join(
        employees.distinct().select("employee_id", "job_id"), jobs.distinct().select("job_id", "band_midpoint"), "job_id"
    ).groupBy("employee_id").agg(F.max("band_midpoint").alias("_mid"))
    per_emp = steps.groupBy("employee_id").agg(
        F.sort_array(F.collect_list(F.struct("effective_date", "comp_id", "salary", "compa_ratio", "raise_pct"))).alias("_s")
    ).join(mid, "employee_id", "left")
    first = F.col("_s")[0]
    start = round_to_hundred(F.col("_mid") * first["compa_ratio"])
    rolled = F.aggregate(
        F.slice(F.col("_s"), 2, F.greatest(F.size("_s") - 1, F.lit(0))),
        F.array(start),
        lambda acc, x: F.concat(acc, F.array(round_to_hundred(F.element_at(acc, -1) * (F.lit(1.0) + x["raise_pct"])))),
    )
    out = per_emp.select("employee_id", F.posexplode(F.arrays_zip(F.col("_s"), rolled.alias("_r"))).alias("step", "z"))
    return out.select(
        "employee_id", F.col("step").cast("long").alias("step"),
        F.col("z._s.comp_id").alias("comp_id"), F.col("z._s.effective_date").alias("effective_date"),
        F.col("z._s.salary").alias("recorded_salary"), F.col("z._s.raise_pct").alias("raise_pct"),
        F.col("z._r").alias("rolled_salary"),
        (F.col("z._r") - F.col("z._s.salary")).alias("difference"),
    )
