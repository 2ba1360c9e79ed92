"""Statistical acceptance of a workforce dataset: headline metrics against benchmarks, distribution
shape, tenure survival, rank correlations and key integrity, with an overall verdict.

Every statistic is computed on the executors from aggregates; the driver only sees the few result
rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.functions import dates
from hrforge.functions.codes import TERM_TYPES, VOLUNTARY
from hrforge.operators.stats import fixed_bins, js_distance, kaplan_meier, spearman
from hrforge.plans.pay import latest_compa_ratio
from hrforge.session import checkpoint
from hrforge.sources.raw import RawTables

YEARS = 3.0
# Benchmark targets and tolerances of the headline metrics: (metric, target, tolerance).
TARGETS = [
    ("annual_attrition", 0.145, 0.03),
    ("regrettable_share", 0.30, 0.05),
    ("enps", 34.0, 5.0),
    ("compa_ratio_mean", 1.00, 0.05),
    ("compa_ratio_std", 0.10, 0.03),
    ("span_of_control", 6.5, None),
]
WARN_FRACTION = 0.8
JS_THRESHOLD = 0.12
# Expected share of each modal rating 1 to 5.
RATING_SHAPE = [0.05, 0.15, 0.40, 0.30, 0.10]
# Expected compa-ratio shape: Normal(1.0, 0.1) clipped to [0.7, 1.4] in ten bins.
COMPA_MEAN, COMPA_SD, COMPA_LO, COMPA_HI, COMPA_BINS = 1.0, 0.1, 0.7, 1.4, 10
# Expected eNPS score shape: 0.15 spread over 0-6, 0.20 on 7 and 8 each, 0.225 on 9 and 10 each.
ENPS_SHAPE = [0.15 / 7] * 7 + [0.20, 0.20, 0.225, 0.225]
MEDIAN_TARGET_YEARS, MEDIAN_TOLERANCE = 2.4, 0.4


def modal_rating(ratings: DataFrame) -> DataFrame:
    """Per employee the most frequent non-NULL rating, ties to the lowest value. ``mode`` keeps a
    small map per group and aggregates map-side, so a hot key costs nothing extra."""
    return ratings.filter(F.col("rating").isNotNull()).groupBy("employee_id").agg(
        F.mode("rating", deterministic=True).alias("modal_rating")
    )


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.cast("double").alias("value")).select(F.lit(name).alias("metric"), "value")


def benchmark_metrics(raw: RawTables, years: float = YEARS) -> DataFrame:
    events, employees = raw.workforce_events.distinct(), raw.employees.distinct()
    surveys = raw.survey_responses.distinct()
    n_emp = employees.agg(F.count(F.lit(1))).scalar()
    attrition = _metric(
        events, "annual_attrition",
        F.try_divide(F.count_if(F.col("event_type").isin(*TERM_TYPES)).cast("double"), n_emp * F.lit(years)),
    )
    vol = events.filter((F.col("event_type") == VOLUNTARY) & F.col("is_regrettable").isNotNull())
    regret = _metric(vol, "regrettable_share", F.coalesce(F.try_divide(F.count_if("is_regrettable"), F.count(F.lit(1))), F.lit(0.0)))
    s = F.col("enps_score")
    enps = _metric(surveys, "enps", F.try_divide(F.lit(100.0) * (F.count_if(s >= 9) - F.count_if(s <= 6)), F.count(F.lit(1))))
    ratio = latest_compa_ratio(raw.compensation)
    mean = _metric(ratio, "compa_ratio_mean", F.avg("compa_ratio"))
    std = _metric(ratio, "compa_ratio_std", F.stddev_samp("compa_ratio"))
    reports = employees.filter(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(F.count(F.lit(1)).alias("n"))
    span = _metric(reports, "span_of_control", F.coalesce(F.avg("n"), F.lit(0.0)))
    return attrition.unionByName(regret).unionByName(enps).unionByName(mean).unionByName(std).unionByName(span)


def benchmark_grades(metrics: DataFrame, targets: Sequence[tuple] = TARGETS) -> DataFrame:
    spark = metrics.sparkSession
    t = spark.createDataFrame(list(targets), "metric string, target double, tolerance double")
    j = metrics.join(F.broadcast(t), "metric", "inner")
    gap = F.when(F.col("tolerance").isNotNull(), F.abs(F.col("value") - F.col("target")))
    verdict = (
        F.when(F.col("tolerance").isNull(), "INFO")
        .when(gap <= F.lit(WARN_FRACTION) * F.col("tolerance"), "PASS")
        .when(gap <= F.col("tolerance"), "WARN")
        .otherwise("FAIL")
    )
    return j.select("metric", "value", "target", "tolerance", gap.alias("gap"), verdict.alias("verdict")).withColumn(
        "passed", F.col("verdict") != "FAIL"
    )


def _normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def compa_shape() -> list[float]:
    """Mass of Normal(mean, sd) in each equal bin of [lo, hi], renormalised over [lo, hi]."""
    w = (COMPA_HI - COMPA_LO) / COMPA_BINS
    cdf = [_normal_cdf((COMPA_LO + i * w - COMPA_MEAN) / COMPA_SD) for i in range(COMPA_BINS + 1)]
    mass = [cdf[i + 1] - cdf[i] for i in range(COMPA_BINS)]
    total = cdf[-1] - cdf[0]
    return [m / total for m in mass]


def _shares(values: DataFrame, col: str) -> DataFrame:
    """Observed share of each value (denominator: every non-NULL value)."""
    counts = values.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("long").alias("bin")).agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c")).scalar()
    return counts.select("bin", (F.col("c") / total).alias("p"))


def _expected(spark: SparkSession, support: Sequence[int], shape: Sequence[float]) -> DataFrame:
    return spark.createDataFrame(list(zip(support, shape)), "bin bigint, q double")


def _check(spark: SparkSession, name: str, observed: DataFrame, support: Sequence[int], shape: Sequence[float]) -> DataFrame:
    exp = _expected(spark, support, shape)
    obs = observed.join(F.broadcast(exp.select("bin")), "bin", "right").select("bin", F.coalesce("p", F.lit(0.0)).alias("p"))
    # Values outside the support keep their weight in the denominator but are not a bin of their own.
    d = js_distance(obs, exp)
    return d.select(
        F.lit(name).alias("check"), "distance", F.lit(JS_THRESHOLD).alias("threshold"),
        (F.col("distance") < F.lit(JS_THRESHOLD)).alias("passed"),
    )


def distribution_checks(raw: RawTables) -> DataFrame:
    spark = raw.spark
    modes = modal_rating(raw.performance_ratings.distinct())
    rating = _check(spark, "modal_rating", _shares(modes, "modal_rating"), range(1, 6), RATING_SHAPE)
    ratio = latest_compa_ratio(raw.compensation).select(
        fixed_bins(F.col("compa_ratio"), COMPA_LO, COMPA_HI, COMPA_BINS).alias("b")
    )
    compa = _check(spark, "compa_ratio", _shares(ratio, "b"), range(1, COMPA_BINS + 1), compa_shape())
    scores = raw.survey_responses.distinct().select("enps_score")
    enps = _check(spark, "enps_score", _shares(scores, "enps_score"), range(0, 11), ENPS_SHAPE)
    return rating.unionByName(compa).unionByName(enps)


def compa_ratio_histogram(compensation: DataFrame) -> DataFrame:
    """Ten bins of the latest compa-ratio per employee, clipped to [0.7, 1.4]; all bins present."""
    spark = compensation.sparkSession
    ratio = latest_compa_ratio(compensation).select(fixed_bins(F.col("compa_ratio"), COMPA_LO, COMPA_HI, COMPA_BINS).alias("bin"))
    counts = ratio.groupBy("bin").agg(F.count(F.lit(1)).alias("employee_count"))
    total = counts.agg(F.sum("employee_count")).scalar()
    w = (COMPA_HI - COMPA_LO) / COMPA_BINS
    bins = spark.createDataFrame(
        [(i, round(COMPA_LO + (i - 1) * w, 10), round(COMPA_LO + i * w, 10)) for i in range(1, COMPA_BINS + 1)],
        "bin bigint, bin_low double, bin_high double",
    )
    out = F.broadcast(bins).join(counts, "bin", "left")
    n = F.coalesce(F.col("employee_count"), F.lit(0)).cast("long")
    return out.select("bin", "bin_low", "bin_high", n.alias("employee_count"), F.try_divide(n.cast("double"), total).alias("share"))


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Share of employees at each modal rating 1 to 5 (modes outside 1-5 stay in the denominator)."""
    spark = ratings.sparkSession
    modes = modal_rating(ratings.distinct())
    counts = modes.groupBy(F.col("modal_rating").alias("rating")).agg(F.count(F.lit(1)).alias("employee_count"))
    total = counts.agg(F.sum("employee_count")).scalar()
    support = spark.createDataFrame([(r,) for r in range(1, 6)], "rating bigint")
    out = F.broadcast(support).join(counts, "rating", "left")
    n = F.coalesce(F.col("employee_count"), F.lit(0)).cast("long")
    return out.select("rating", n.alias("employee_count"), F.try_divide(n.cast("double"), total).alias("share"))


def span_of_control(employees: DataFrame) -> DataFrame:
    emp = employees.distinct()
    reports = emp.filter(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(F.count(F.lit(1)).alias("direct_reports"))
    ids = emp.select(F.col("employee_id").alias("manager_id")).distinct().withColumn("_e", F.lit(True))
    out = reports.join(ids, "manager_id", "left")
    return out.select("manager_id", "direct_reports", F.coalesce("_e", F.lit(False)).alias("manager_exists"))


def survival_frame(raw: RawTables) -> DataFrame:
    """Per employee row and termination event: tenure in months (days / 30.44) to the exit, or to the
    latest event date for stayers, with the exit indicator."""
    events = raw.workforce_events.distinct()
    emp = raw.employees.distinct().select("employee_id", "hire_date", "dept_id")
    exits = events.filter(F.col("event_type").isin(*TERM_TYPES)).select("employee_id", F.col("event_date").alias("exit_date"))
    window_end = events.agg(F.max("event_date")).scalar()
    rows = emp.join(exits, "employee_id", "left")
    return rows.select(
        "employee_id", "hire_date", "exit_date",
        F.col("exit_date").isNotNull().alias("exited"),
        dates.elapsed_months("hire_date", F.coalesce(F.col("exit_date"), window_end)).alias("time_months"),
        "dept_id",
    )


def survival_curve(frame: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return kaplan_meier(frame, "time_months", "exited", by)


def survival_summary(curve: DataFrame) -> DataFrame:
    t, s = F.col("time_months"), F.col("survival")

    def at(h: float):
        return F.coalesce(F.max_by(F.when(t <= h, s), F.when(t <= h, t)), F.lit(1.0))

    agg = curve.agg(
        F.min(F.when(s <= 0.5, t)).alias("median_months"),
        at(12).alias("s_12"), at(24).alias("s_24"), at(36).alias("s_36"),
    )
    years = F.col("median_months") / F.lit(12.0)
    gap = F.abs(years - F.lit(MEDIAN_TARGET_YEARS))
    verdict = (
        F.when(years.isNull(), "WARN")
        .when(gap <= F.lit(WARN_FRACTION * MEDIAN_TOLERANCE), "PASS")
        .when(gap <= F.lit(MEDIAN_TOLERANCE), "WARN")
        .otherwise("FAIL")
    )
    return agg.select("median_months", years.alias("median_years"), "s_12", "s_24", "s_36", verdict.alias("verdict"))


def spearman_checks(raw: RawTables) -> DataFrame:
    """Rank correlations of the modal rating with termination (expected negative), the latest
    compa-ratio (positive) and regrettability among voluntary exits (positive)."""
    emp = raw.employees.distinct().select("employee_id")
    modes = modal_rating(raw.performance_ratings.distinct())
    ratio = latest_compa_ratio(raw.compensation)
    terms = raw.workforce_events.distinct().filter(F.col("event_type").isin(*TERM_TYPES)).select(
        "employee_id", F.col("event_type").alias("_type"), "is_regrettable"
    )
    frame = emp.join(modes, "employee_id", "inner").join(ratio, "employee_id", "inner")
    frame = frame.join(terms, "employee_id", "left").withColumn(
        "is_terminated", F.when(F.col("_type").isNotNull(), 1).otherwise(0)
    ).select("employee_id", "modal_rating", "compa_ratio", "is_terminated")
    # The frame feeds six rank computations; one reliable checkpoint in the shared folder keeps them
    # from recomputing the joins.
    frame = checkpoint(raw.spark, frame)
    # every frame row meets every voluntary exit of its employee
    exits = terms.filter((F.col("_type") == VOLUNTARY) & F.col("is_regrettable").isNotNull())
    regret = frame.join(exits, "employee_id").withColumn("_r", F.col("is_regrettable").cast("int"))
    checks = [
        ("terminated", spearman(frame, "modal_rating", "is_terminated"), F.col("rho") < -0.05),
        ("compa_ratio", spearman(frame, "modal_rating", "compa_ratio"), F.col("rho") > 0.05),
        ("regrettable", spearman(regret, "modal_rating", "_r"), F.col("rho") > 0.05),
    ]
    out = None
    for name, df, ok in checks:
        row = df.select(
            F.lit(name).alias("pair"), "n", "rho", "t_stat",
            F.when(F.col("n") < 10, True).otherwise(F.coalesce(ok, F.lit(False))).alias("passed"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def statistical_validation(
    grades: DataFrame, distributions: DataFrame, summary: DataFrame, correlations: DataFrame, keys: DataFrame
) -> DataFrame:
    """One row per layer (failures = failing rows of its input) and an overall row (failures = failing
    layers); every layer is evaluated even when another fails."""
    def layer(name: str, df: DataFrame, failed) -> DataFrame:
        return df.agg(F.count_if(failed).cast("long").alias("failures")).select(
            F.lit(name).alias("layer"), (F.col("failures") == 0).alias("passed"), "failures"
        )

    layers = (
        layer("scalars", grades.filter(F.col("verdict") != "INFO"), ~F.col("passed"))
        .unionByName(layer("distributions", distributions, ~F.col("passed")))
        .unionByName(layer("survival", summary, F.col("verdict") == "FAIL"))
        .unionByName(layer("correlations", correlations, ~F.col("passed")))
        .unionByName(layer("keys", keys, ~F.col("passed")))
    )
    overall = layers.agg(F.count_if(~F.col("passed")).cast("long").alias("failures")).select(
        F.lit("overall").alias("layer"), (F.col("failures") == 0).alias("passed"), "failures"
    )
    return layers.unionByName(overall)
