"""Rules over employment spells: the events a spell implies and their reconciliation with the recorded
log, censoring at an earlier data cut, the expected review schedule, and regrettable-exit scoring and
calibration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrforge.functions import dates
from hrforge.functions.codes import HIRE, TERM_TYPES, VOLUNTARY, key_hash

WINDOW_START = dt.date(2021, 1, 1)
CENSOR_AT = dt.date(2025, 1, 1)
REVIEW_FROM = dt.date(2021, 1, 1)
REVIEW_UNTIL = dt.date(2026, 1, 1)
REVIEW_EVERY_MONTHS = 6
PAY_FROM = dt.date(2019, 1, 1)
REGRETTABLE_SHARE = 0.30


def events_from_spells(employees: DataFrame, window_start: dt.date = WINDOW_START) -> DataFrame:
    """A hire event for spells starting on or after ``window_start`` and an exit event for every
    spell with an exit date, whenever it falls."""
    emp = employees.distinct()
    hire = F.struct(
        F.concat("employee_id", F.lit("-hire")).alias("event_id"), F.col("hire_date").alias("event_date"),
        F.lit(HIRE).alias("event_type"), F.lit(False).alias("is_regrettable"),
    )
    exit_ = F.struct(
        F.concat("employee_id", F.lit("-exit")).alias("event_id"), F.col("exit_date").alias("event_date"),
        F.col("exit_type").alias("event_type"),
        F.when(F.col("exit_type") == VOLUNTARY, F.lit(None).cast("boolean")).otherwise(F.lit(False)).alias("is_regrettable"),
    )
    has_hire = F.coalesce(F.col("hire_date") >= F.lit(window_start), F.lit(False))
    has_exit = F.col("exit_date").isNotNull()
    both = F.filter(
        F.array(F.when(has_hire, hire), F.when(has_exit, exit_)), lambda e: e.isNotNull()
    )
    out = emp.select("employee_id", F.explode(both).alias("e"))
    return out.select("e.event_id", "employee_id", "e.event_date", "e.event_type", "e.is_regrettable")


def event_reconciliation(expected: DataFrame, recorded: DataFrame) -> DataFrame:
    """Per (employee, hire/exit type): missing, extra, or misdated (no shared date) recorded events.
    Both sides meet in one aggregate over their union instead of a join."""
    types = [HIRE, *TERM_TYPES]
    e = expected.filter(F.col("event_type").isin(*types) & F.col("event_date").isNotNull()).select(
        "employee_id", "event_type", "event_date", F.lit(1).alias("_e"), F.lit(0).alias("_r")
    )
    r = recorded.distinct().filter(F.col("event_type").isin(*types) & F.col("event_date").isNotNull()).select(
        "employee_id", "event_type", "event_date", F.lit(0).alias("_e"), F.lit(1).alias("_r")
    )
    per_date = e.unionByName(r).groupBy("employee_id", "event_type", "event_date").agg(
        F.max("_e").alias("_e"), F.max("_r").alias("_r")
    )
    agg = per_date.groupBy("employee_id", "event_type").agg(
        F.min(F.when(F.col("_e") == 1, F.col("event_date"))).alias("expected_date"),
        F.min(F.when(F.col("_r") == 1, F.col("event_date"))).alias("recorded_date"),
        F.max(F.col("_e") * F.col("_r")).alias("_shared"),
    )
    status = (
        F.when(F.col("recorded_date").isNull(), "missing")
        .when(F.col("expected_date").isNull(), "extra")
        .when(F.col("_shared") == 0, "date_mismatch")
    )
    out = agg.select(
        "employee_id", "event_type", status.alias("status"), "expected_date", "recorded_date",
        F.datediff("recorded_date", "expected_date").cast("long").alias("day_gap"),
    )
    return out.filter(F.col("status").isNotNull())


def window_censoring(employees: DataFrame, window_end: dt.date = CENSOR_AT) -> DataFrame:
    """Spells cut at ``window_end``: exits on or after it become censored."""
    emp = employees.distinct().filter(F.col("hire_date") < F.lit(window_end))
    seen = F.col("exit_date") < F.lit(window_end)
    obs = F.when(seen, F.col("exit_date"))
    return emp.select(
        "employee_id", "hire_date", obs.alias("observed_exit_date"),
        F.when(seen, F.col("exit_type")).alias("observed_exit_type"), obs.isNull().alias("censored"),
    )


def recurring_dates(
    spells: DataFrame, every: int, start: dt.date, until: dt.date, first_k: int = 1
) -> DataFrame:
    """Rows (spell row, k, date) for the dates ``hire_date + every x k`` months, k = first_k, first_k
    + 1, ..., each added to the hire date directly (a day past the month's end clamps to its last
    day), kept inside ``[start, until)`` and before the exit. The k range is derived per row, so an
    early hire does not generate decades of discarded dates."""
    emp = spells.filter(F.col("hire_date").isNotNull())
    hi_k = F.floor(dates.months_crossed("hire_date", F.lit(until)) / every) + 1
    lo_k = F.greatest(F.floor(dates.months_crossed("hire_date", F.lit(start)) / every) - 1, F.lit(first_k))
    ks = F.when(hi_k >= lo_k, F.sequence(lo_k.cast("int"), hi_k.cast("int"))).otherwise(F.array().cast("array<int>"))
    rows = emp.withColumn("k", F.explode(ks)).withColumn("scheduled_date", F.add_months("hire_date", F.col("k") * every))
    return rows.filter(
        (F.col("scheduled_date") >= F.lit(start)) & (F.col("scheduled_date") < F.lit(until))
        & (F.col("exit_date").isNull() | (F.col("scheduled_date") < F.col("exit_date")))
    )


def review_schedule(
    employees: DataFrame,
    ratings: DataFrame,
    start: dt.date = REVIEW_FROM,
    until: dt.date = REVIEW_UNTIL,
    every: int = REVIEW_EVERY_MONTHS,
) -> DataFrame:
    """Expected review dates every ``every`` months of tenure inside ``[start, until)`` and before the
    exit, and whether a review of that employee is recorded on the date."""
    rows = recurring_dates(employees.distinct().select("employee_id", "hire_date", "exit_date"), every, start, until)
    done = ratings.select("employee_id", F.col("review_date").alias("scheduled_date")).filter(
        F.col("scheduled_date").isNotNull()
    ).distinct().withColumn("has_review", F.lit(True))
    out = rows.join(done, ["employee_id", "scheduled_date"], "left")
    return out.select(
        "employee_id", F.col("scheduled_date").alias("review_date"),
        F.when(F.col("k") % 2 == 1, "MID").otherwise("YEAR_END").alias("review_cycle"),
        F.coalesce("has_review", F.lit(False)).alias("has_review"),
    )


def pay_review_schedule(
    employees: DataFrame, compensation: DataFrame, start: dt.date = PAY_FROM, until: dt.date = REVIEW_UNTIL
) -> DataFrame:
    """Expected pay records at hire and on every anniversary inside ``[start, until)`` and before the
    exit, and whether a pay record of that employee carries exactly that effective date."""
    rows = recurring_dates(employees.distinct().select("employee_id", "hire_date", "exit_date"), 12, start, until, first_k=0)
    done = compensation.select("employee_id", F.col("effective_date").alias("scheduled_date")).filter(
        F.col("scheduled_date").isNotNull()
    ).distinct().withColumn("has_record", F.lit(True))
    out = rows.join(done, ["employee_id", "scheduled_date"], "left")
    return out.select(
        "employee_id", F.col("scheduled_date").alias("expected_date"), F.col("k").cast("long").alias("anniversary"),
        F.coalesce("has_record", F.lit(False)).alias("has_record"),
    )


def regrettable_risk(events: DataFrame, employees: DataFrame, plans: DataFrame) -> DataFrame:
    """Likelihood that a voluntary exit is regrettable, from tier, criticality and bench strength:
    min(0.95, 0.05 + 0.15 x max(0, tier - 2) + 0.20 if critical + 0.20 if no successor)."""
    ev = events.distinct().filter(F.col("event_type") == VOLUNTARY).select("event_id", "employee_id")
    emp = employees.distinct().select("employee_id", "perf_tier", F.lit(True).alias("_emp"))
    plan = plans.distinct().select(
        "employee_id", "is_critical_role", F.col("successor_readiness_count").alias("successor_count"),
        F.lit(True).alias("_plan"),
    )
    rows = ev.join(emp, "employee_id", "left").join(plan, "employee_id", "left")
    crit = F.when(F.col("_plan").isNull(), F.lit(False)).otherwise(F.col("is_critical_role"))
    succ = F.when(F.col("_plan").isNull(), F.lit(1).cast("long")).otherwise(F.col("successor_count"))
    rows = rows.select("event_id", "employee_id", "perf_tier", "_emp", crit.alias("is_critical_role"), succ.alias("successor_count"))
    score = (
        F.lit(0.05)
        + F.lit(0.15) * F.greatest(F.lit(0), F.col("perf_tier") - 2)
        + F.when(F.coalesce(F.col("is_critical_role"), F.lit(False)), F.lit(0.20)).otherwise(F.lit(0.0))
        + F.when(F.col("successor_count") == 0, F.lit(0.20)).otherwise(F.lit(0.0))
    )
    risk = F.when(F.col("_emp").isNotNull() & F.col("perf_tier").isNotNull(), F.least(F.lit(0.95), score))
    return rows.select("event_id", "employee_id", "perf_tier", "is_critical_role", "successor_count", risk.alias("regrettable_risk"))


def regrettable_calibration(events: DataFrame, share: float = REGRETTABLE_SHARE, buckets: int = 1024) -> DataFrame:
    """Flip the fewest regrettable flags so that exactly ``round(share x n)`` voluntary exits are
    regrettable, choosing flips by the smallest key hash (ties by id).

    The candidates are ranked globally without a single-partition window: the top bits of the hash
    pick one of ``buckets`` buckets, prefix sums over the bucket counts give each bucket's offset, and
    ranks are taken within buckets.
    """
    ids = events.filter(F.col("event_type") == VOLUNTARY).groupBy("event_id").agg(
        F.bool_or("is_regrettable").alias("is_regrettable")
    ).withColumn("_true", F.coalesce(F.col("is_regrettable"), F.lit(False)))
    totals = ids.agg(F.count(F.lit(1)).alias("n"), F.count_if("_true").alias("c"))
    n, c = totals.select("n").scalar(), totals.select("c").scalar()
    target = F.round(F.lit(share) * n).cast("long")
    need = target - c
    h = key_hash("event_id")
    cand = ids.withColumn("_h", h).withColumn(
        "_cand", F.when(need < 0, F.col("_true")).otherwise(~F.col("_true"))
    )
    shift = 32 - (buckets - 1).bit_length()
    cand = cand.withColumn("_b", F.shiftright("_h", shift))
    cands = cand.filter("_cand")
    per_b = cands.groupBy("_b").agg(F.count(F.lit(1)).alias("_bc"))
    off = per_b.select(
        "_b", (F.sum("_bc").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_bc")).alias("_off")
    )
    ranked = cands.withColumn("_in", F.row_number().over(Window.partitionBy("_b").orderBy("_h", "event_id")))
    ranked = ranked.join(F.broadcast(off), "_b").select("event_id", (F.col("_off") + F.col("_in")).alias("_rank"))
    flips = ranked.filter(F.col("_rank") <= F.abs(need)).select("event_id", F.lit(True).alias("flipped"))
    out = ids.join(flips, "event_id", "left").withColumn("flipped", F.coalesce("flipped", F.lit(False)))
    calibrated = F.when(F.col("flipped"), ~F.col("_true")).otherwise(F.col("_true"))
    return out.select("event_id", "is_regrettable", calibrated.alias("calibrated"), "flipped")

