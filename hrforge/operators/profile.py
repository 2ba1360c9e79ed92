"""Aggregate profiles of a table and a metric-by-metric comparison of two profiles, for checking that
two builds of the same table agree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_profiles(
    a: DataFrame,
    b: DataFrame,
    exact: Sequence[str],
    date_cols: Sequence[str],
    relative: Sequence[str],
    rel_tol: float = 0.001,
) -> DataFrame:
    """One row per metric: ``a_value``, ``b_value`` (dates as days since 1970-01-01), the rule and
    whether it passed. ``exact`` and ``date_cols`` must be equal; ``relative`` pass when both are NULL,
    both 0, or ``|a - b| / max(|a|, 1e-12) < rel_tol`` with a NULL counting as 0."""

    def stack(df: DataFrame, side: str) -> DataFrame:
        items = []
        for m in exact:
            items.append(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"), F.lit("exact").alias("rule")))
        for m in date_cols:
            items.append(F.struct(F.lit(m).alias("metric"), F.unix_date(F.col(m)).cast("double").alias("v"), F.lit("date").alias("rule")))
        for m in relative:
            items.append(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"), F.lit("relative").alias("rule")))
        return df.select(F.explode(F.array(*items)).alias("x")).select(
            "x.metric", F.col("x.v").alias(side), "x.rule"
        )

    sa, sb = stack(a, "a_value"), stack(b, "b_value").drop("rule")
    j = sa.join(sb, "metric", "full")
    av, bv = F.col("a_value"), F.col("b_value")
    a0, b0 = F.coalesce(av, F.lit(0.0)), F.coalesce(bv, F.lit(0.0))
    rel_ok = (
        (av.isNull() & bv.isNull())
        | ((a0 == 0) & (b0 == 0))
        | (F.abs(a0 - b0) / F.greatest(F.abs(a0), F.lit(1e-12)) < F.lit(rel_tol))
    )
    passed = F.when(F.col("rule") == "relative", rel_ok).otherwise(av.eqNullSafe(bv))
    return j.select("metric", "a_value", "b_value", "rule", F.coalesce(passed, F.lit(False)).alias("passed"))
