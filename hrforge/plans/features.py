"""Point-in-time retention features with a forward twelve-month voluntary-exit label.

For each snapshot date ``s`` the cohort is every staged employee row active on ``s``. Survey signals
use only responses dated on or before ``s``; the label looks at exits in ``(s, s + 12 months]``. The
result is checked against a typed contract; rows breaking a NOT NULL constraint are quarantined.

Several snapshot dates are built in one plan: each employee row is expanded to the snapshots at which
it is active, and survey responses are pre-aggregated per employee and snapshot interval before they
are accumulated, so a respondent with a very large share of responses costs one small row per
interval rather than a large group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrforge.functions import dates
from hrforge.functions.codes import VOLUNTARY
from hrforge.operators.contract import ColumnSpec, Contract, conform, split_not_null
from hrforge.operators.joins import asof_latest, lookup_join
from hrforge.plans.warehouse import Warehouse
from hrforge.session import checkpoint

SNAPSHOT = dt.date(2024, 7, 1)
LABEL_MONTHS = 12

FEATURE_CONTRACT = Contract(
    columns=(
        ColumnSpec("employee_id", T.StringType(), "immutable", not_null=True),
        ColumnSpec("snapshot_date", T.DateType(), "immutable", not_null=True),
        ColumnSpec("tenure_months", T.LongType(), "slowly_mutable"),
        ColumnSpec("performance_tier", T.StringType(), "mutable"),
        ColumnSpec("compa_ratio", T.DoubleType(), "mutable"),
        ColumnSpec("is_critical_role", T.BooleanType(), "slowly_mutable"),
        ColumnSpec("successor_count", T.LongType(), "mutable"),
        ColumnSpec("age_at_window_close", T.LongType(), "immutable", not_null=True),
        ColumnSpec("gender", T.StringType(), "immutable", not_null=True),
        ColumnSpec("enps", T.LongType(), "mutable"),
        ColumnSpec("engagement_score", T.DoubleType(), "mutable"),
        ColumnSpec("manager_relationship_score", T.DoubleType(), "mutable"),
        ColumnSpec("voluntary_exit_label", T.BooleanType(), "label"),
    ),
    identifiers=("employee_id", "snapshot_date"),
)
FEATURE_COLUMNS = [c.name for c in FEATURE_CONTRACT.columns]


def quarter_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], dt.date(first.year, 3 * ((first.month - 1) // 3) + 1, 1)
    while d <= last:
        if d >= first:
            out.append(d)
        d = dt.date(d.year + (d.month + 2) // 12, (d.month + 2) % 12 + 1, 1)
    return out


def _snap_array(snapshots: Sequence[dt.date]) -> Column:
    return F.array(*[F.lit(s) for s in sorted(set(snapshots))])


def cohort(employees: DataFrame, snapshots: Sequence[dt.date]) -> DataFrame:
    """Each employee row once per snapshot date at which it is active."""
    active = F.filter(_snap_array(snapshots), lambda s: dates.is_active(F.col("hire_date"), F.col("exit_date"), s))
    return employees.withColumn("snapshot_date", F.explode(active))


def survey_signals(surveys: DataFrame, snapshots: Sequence[dt.date]) -> DataFrame:
    """Per (employee_id, snapshot_date): eNPS from the stored categories (rounded half away from
    zero) and mean engagement and manager scores over responses dated on or before the snapshot."""
    snaps = _snap_array(snapshots)
    d = F.col("survey_date")
    cat = F.col("response_category")
    dated = surveys.filter(d.isNotNull() & (d <= F.lit(max(snapshots))))
    if len(set(snapshots)) == 1:
        # One snapshot: every dated response counts once, no interval bookkeeping.
        bucket = F.lit(max(snapshots))
    else:
        bucket = F.element_at(F.filter(snaps, lambda s: s >= d), 1)
    pre = dated.groupBy("employee_id", bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(cat == "PROMOTER").alias("p"),
        F.count_if(cat == "DETRACTOR").alias("q"),
        F.sum("engagement_score").alias("es"),
        F.count("engagement_score").alias("ec"),
        F.sum("manager_relationship_score").alias("ms"),
        F.count("manager_relationship_score").alias("mc"),
    )
    if len(set(snapshots)) == 1:
        acc = pre.withColumnRenamed("_b", "snapshot_date")
    else:
        spread = pre.select(
            "employee_id", F.explode(F.filter(snaps, lambda s: s >= F.col("_b"))).alias("snapshot_date"),
            "n", "p", "q", "es", "ec", "ms", "mc",
        )
        acc = spread.groupBy("employee_id", "snapshot_date").agg(
            *[F.sum(c).alias(c) for c in ["n", "p", "q", "es", "ec", "ms", "mc"]]
        )
    return acc.select(
        "employee_id", "snapshot_date",
        F.round(F.lit(100.0) * (F.col("p") - F.col("q")) / F.col("n")).cast("long").alias("enps"),
        F.try_divide(F.col("es"), F.col("ec")).alias("engagement_score"),
        F.try_divide(F.col("ms"), F.col("mc")).alias("manager_relationship_score"),
    )


def forward_label(exit_type: Column, exit_date: Column, at: Column, months: int = LABEL_MONTHS) -> Column:
    """TRUE for a voluntary exit in ``(at, at + months]``; FALSE otherwise, never NULL."""
    hit = (exit_type == VOLUNTARY) & (exit_date > at) & (exit_date <= F.add_months(at, months))
    return F.coalesce(hit, F.lit(False))


def feature_rows(
    wh: Warehouse,
    snapshots: Sequence[dt.date] = (SNAPSHOT,),
    asof: bool = False,
    history: DataFrame | None = None,
) -> DataFrame:
    """The feature rows before the contract's NOT NULL quarantine.

    With ``asof`` the pay, tier and job come from the records in force on the snapshot date (pay
    history, reviews and the Type 2 employee ``history``) instead of the current employee record.
    """
    s = F.col("snapshot_date")
    rows = cohort(wh.employees, snapshots)
    plans = wh.succession.select("employee_id", F.col("successor_readiness_count").alias("_succ"))
    rows = rows.join(plans, "employee_id", "left")
    rows = rows.join(survey_signals(wh.surveys, snapshots), ["employee_id", "snapshot_date"], "left")

    if asof:
        keys = rows.select("employee_id", "snapshot_date")
        pay = asof_latest(keys, wh.compensation, "employee_id", "snapshot_date", "effective_date", "comp_id",
                          ["compa_ratio"], strict=False).withColumnRenamed("compa_ratio", "_pay_ratio")
        tier = asof_latest(keys, wh.ratings, "employee_id", "snapshot_date", "review_date", "rating_id",
                           ["performance_rating"], strict=False)
        rows = rows.join(pay, ["employee_id", "snapshot_date"], "left").join(
            tier, ["employee_id", "snapshot_date"], "left"
        )
        if history is None:
            raise ValueError("as-of features need the Type 2 employee history")
        ver = history.select(F.col("employee_id").alias("_hid"), F.col("job_id").alias("_hjob"), "valid_from", "valid_to")
        k = keys.distinct()
        at = dates.midnight_utc(k["snapshot_date"])
        covering = k.join(ver, (k["employee_id"] == ver["_hid"]) & (ver["valid_from"] <= at) & (at < ver["valid_to"]), "inner")
        covering = covering.groupBy("employee_id", "snapshot_date").agg(
            F.max("_hjob").alias("_hjob"), F.lit(True).alias("_hcov")
        )
        rows = rows.join(covering, ["employee_id", "snapshot_date"], "left")
        job_col = F.when(F.col("_hcov"), F.col("_hjob")).otherwise(F.col("job_id"))
        ratio_col = F.col("_pay_ratio")
        tier_col = F.col("performance_rating").cast("string")
    else:
        job_col = F.col("job_id")
        ratio_col = F.col("compa_ratio")
        tier_col = F.col("performance_tier").cast("string")

    rows = rows.withColumn("_job", job_col)
    crit = wh.dim_job.select(F.col("job_id").alias("_job"), "is_critical_role")
    rows = lookup_join(rows, crit, "_job")
    return rows.select(
        "employee_id",
        s,
        dates.months_crossed("hire_date", s).alias("tenure_months"),
        tier_col.alias("performance_tier"),
        ratio_col.cast("double").alias("compa_ratio"),
        "is_critical_role",
        F.coalesce(F.col("_succ"), F.lit(0)).cast("long").alias("successor_count"),
        dates.age_years("birth_date", s).alias("age_at_window_close"),
        "gender",
        "enps",
        "engagement_score",
        "manager_relationship_score",
        forward_label(F.col("exit_type"), F.col("exit_date"), s).alias("voluntary_exit_label"),
    )


def attrition_features(
    wh: Warehouse,
    snapshots: Sequence[dt.date] = (SNAPSHOT,),
    asof: bool = False,
    history: DataFrame | None = None,
    keep: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(published rows, quarantined rows) under the feature contract: a drift in column names, order
    or types fails here, before anything is written; column tags are attached. With ``keep`` the rows
    are stored once and both parts read that copy."""
    rows = conform(feature_rows(wh, snapshots, asof, history), FEATURE_CONTRACT)
    if keep:
        rows = checkpoint(wh.spark, rows, "features")
    return split_not_null(rows, FEATURE_CONTRACT)


def feature_mutability(features: DataFrame) -> DataFrame:
    """One row per feature column in contract order with its Spark type, mutability class and whether
    a model may use it, read from the column tags of the published table."""
    from hrforge.operators.contract import describe_contract

    rows = describe_contract(features.schema, FEATURE_CONTRACT)
    return features.sparkSession.createDataFrame(
        rows, "column_name string, ordinal bigint, spark_type string, mutability string, is_feature boolean"
    )


def survey_coverage(features: DataFrame, min_pct: float = 60.0) -> DataFrame:
    """One row (non-NULL engagement count, total, percent) when coverage is under ``min_pct``; no rows
    when it meets the floor or the input is empty."""
    agg = features.agg(
        F.count("engagement_score").alias("non_null_count"),
        F.count(F.lit(1)).alias("total"),
    )
    agg = agg.select(
        "non_null_count", "total",
        F.try_divide(F.lit(100.0) * F.col("non_null_count"), F.col("total")).alias("coverage_pct"),
    )
    return agg.filter(F.col("coverage_pct") < F.lit(min_pct))
