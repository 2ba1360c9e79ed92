"""Distributed statistics: Jensen-Shannon distance, Kaplan-Meier curves, tie-averaged ranks and
Spearman correlation, and fixed-bin histograms.

Each works on aggregates first (distinct times, distinct values, bin counts), so the windows that
remain run over a domain-sized table, never over row-level data.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-10


def js_distance(observed: DataFrame, expected: DataFrame, key: str = "bin", p: str = "p", q: str = "q") -> DataFrame:
    """One row with the Jensen-Shannon distance between two distributions over the same bins:
    ``1e-10`` is added to every share, both are renormalised, ``m = (p + q) / 2`` and the distance is
    ``sqrt((KL(p, m) + KL(q, m)) / 2)`` with natural logarithms (maximum sqrt(ln 2))."""
    j = observed.select(key, F.col(p).alias("_p")).join(expected.select(key, F.col(q).alias("_q")), key, "full")
    j = j.select(key, (F.coalesce("_p", F.lit(0.0)) + EPS).alias("_p"), (F.coalesce("_q", F.lit(0.0)) + EPS).alias("_q"))
    tot = j.agg(F.sum("_p").alias("sp"), F.sum("_q").alias("sq"))
    sp, sq = tot.select("sp").scalar(), tot.select("sq").scalar()
    n = j.select((F.col("_p") / sp).alias("p"), (F.col("_q") / sq).alias("q"))
    m = (F.col("p") + F.col("q")) / 2
    kl = n.agg(
        F.sum(F.col("p") * F.ln(F.col("p") / m)).alias("kp"),
        F.sum(F.col("q") * F.ln(F.col("q") / m)).alias("kq"),
    )
    return kl.select(F.sqrt(F.greatest((F.col("kp") + F.col("kq")) / 2, F.lit(0.0))).alias("distance"))


def kaplan_meier(df: DataFrame, time: str, event: str, by: Sequence[str] = ()) -> DataFrame:
    """Kaplan-Meier survival at each observed event time per ``by`` group.

    ``at_risk`` counts rows with time >= t (rows censored at t included), ``exits`` the events at t,
    and ``survival`` is the running product of ``1 - exits / at_risk``. Rows are first reduced to one
    per distinct time, so the windows run over distinct times only.
    """
    by = list(by)
    rows = df.filter(F.col(time).isNotNull())
    per_t = rows.groupBy(*by, F.col(time).alias("t")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(event)).alias("_d")
    )
    desc = (Window.partitionBy(*by) if by else Window).orderBy(F.col("t").desc())
    at_risk = per_t.withColumn("at_risk", F.sum("_n").over(desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ev = at_risk.filter(F.col("_d") > 0)
    asc = (Window.partitionBy(*by) if by else Window).orderBy("t")
    factor = F.lit(1.0) - F.col("_d") / F.col("at_risk")
    curve = ev.withColumn("survival", F.product(factor).over(asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return curve.select(
        *by, F.col("t").alias(time), F.col("at_risk").cast("long"), F.col("_d").cast("long").alias("exits"), "survival"
    )


def with_value_buckets(values: DataFrame, col: str, out: str, groups: int = 32) -> DataFrame:
    """Adds the bucket index of ``col``: up to ``groups`` squared buckets between quantiles of the rows' values,
    so each holds about as many of them, however unevenly they lie. Equal values share a bucket and buckets
    are ordered like the values, so prefix sums over buckets are exact. The quantiles are scalar subqueries;
    no action runs while the plan is built."""
    v, n = F.col(col).cast("double"), groups * groups
    quantiles = lambda steps: values.agg(F.percentile_approx(v, [i / n for i in steps], 10 * n).alias("q")).scalar()
    passed = lambda bounds: F.size(F.filter(bounds, lambda b: b < v))
    rows = values.withColumn("__outer", quantiles(range(groups, n, groups))).withColumn("__inner", quantiles(range(1, n)))
    rows = rows.withColumn("__outer", passed(F.col("__outer")))
    inner = passed(F.slice("__inner", F.col("__outer") * groups + 1, groups - 1))
    return rows.withColumn(out, (F.col("__outer") * groups + inner).cast("long")).drop("__outer", "__inner")


def average_ranks(df: DataFrame, col: str, out: str) -> DataFrame:
    """Distinct values of ``col`` with their tie-averaged rank (1-based): rows before the value plus
    (ties + 1) / 2. Values are bucketed; the prefix sums run over bucket totals (a window over at most
    a few thousand rows) and within buckets, so no window sees the whole table."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n")).filter(F.col(col).isNotNull())
    counts = with_value_buckets(counts, col, "__bucket")
    per_b = counts.groupBy("__bucket").agg(F.sum("__n").alias("__bucket_n"))
    before_b = per_b.select(
        "__bucket",
        (F.sum("__bucket_n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__bucket_n")).alias("__offset"),
    )
    wb = Window.partitionBy("__bucket").orderBy(col)
    inside = counts.withColumn(
        "__inside", F.sum("__n").over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n")
    )
    ranked = inside.join(before_b, "__bucket")
    return ranked.select(col, (F.col("__offset") + F.col("__inside") + (F.col("__n") + 1) / 2.0).alias(out))


def spearman(df: DataFrame, a: str, b: str, min_rows: int = 10) -> DataFrame:
    """One row: n, rho (Pearson correlation of tie-averaged ranks, NULL under ``min_rows`` rows or for
    a constant column) and ``t = rho * sqrt((n - 2) / (1 - rho^2))``."""
    pairs = df.select(F.col(a).cast("double").alias("_a"), F.col(b).cast("double").alias("_b"))
    pairs = pairs.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull() & ~F.isnan("_a") & ~F.isnan("_b"))
    ra = average_ranks(pairs, "_a", "_ra")
    rb = average_ranks(pairs, "_b", "_rb")
    # The rank tables hold one row per distinct value; AQE broadcasts them when their measured size
    # allows and keeps a shuffled join otherwise.
    ranked = pairs.join(ra, "_a").join(rb, "_b")
    agg = ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("_ra", "_rb").alias("_cov"),
        F.stddev_samp("_ra").alias("_sa"),
        F.stddev_samp("_rb").alias("_sb"),
    )
    rho = F.when(F.col("n") >= min_rows, F.try_divide(F.col("_cov"), F.col("_sa") * F.col("_sb")))
    out = agg.select("n", rho.alias("rho"))
    t = F.col("rho") * F.sqrt(F.try_divide((F.col("n") - 2).cast("double"), F.lit(1.0) - F.col("rho") * F.col("rho")))
    return out.select("n", "rho", t.alias("t_stat"))


def fixed_bins(value: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of a value clipped to [lo, hi]; equal-width bins, the last one closed. Computed in
    decimal arithmetic so values on a bin edge land in the bin that starts there."""
    dec = "decimal(38,18)"
    lo_d, hi_d = Decimal(repr(lo)), Decimal(repr(hi))
    width = (hi_d - lo_d) / bins
    v = F.least(F.greatest(value, F.lit(lo)), F.lit(hi)).cast(dec)
    idx = F.floor((v - F.lit(str(lo_d)).cast(dec)) / F.lit(str(width)).cast(dec)).cast("long") + 1
    return F.when(value.isNotNull(), F.least(idx, F.lit(bins)))
