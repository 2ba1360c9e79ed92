"""Join operators: size-checked lookups, as-of matches and orphan detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it holds at most this many rows.
BROADCAST_MAX_ROWS = 200_000


_SIZE_CHECKS: dict[tuple, bool] = {}


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Reads at most ``max_rows + 1`` rows; the answer
    is remembered for the same plan over the same input files."""
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _SIZE_CHECKS:
        if len(_SIZE_CHECKS) >= 1024:
            _SIZE_CHECKS.clear()
        _SIZE_CHECKS[key] = df.limit(max_rows + 1).count() <= max_rows
    return _SIZE_CHECKS[key]


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join a fact to a lookup. The lookup is broadcast only after its row count is checked against
    ``max_rows``; a larger one goes through a shuffled join that AQE may still convert."""
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)


def latest_struct(order: Sequence[str | Column], values: Sequence[str]) -> Column:
    """A struct whose ordering is ``order`` then carries ``values``; ``max`` of it picks the values of
    the latest row, ties broken by the later order fields."""
    fields = [F.col(o) if isinstance(o, str) else o for o in order]
    named = [f.alias(f"_o{i}") for i, f in enumerate(fields)]
    return F.struct(*named, *[F.col(v).alias(v) for v in values])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    require: Sequence[str] = (),
) -> DataFrame:
    """The values of the row with the greatest ``order`` per key (ties broken by the next order
    column). Rows with a NULL in an order column or in ``require`` are not candidates.

    Written as an aggregate so each task pre-aggregates before the shuffle: a hot key never has to
    fit in one task.
    """
    cand = df
    for c in list(order) + list(require):
        cand = cand.filter(F.col(c).isNotNull())
    best = F.max(latest_struct(order, values)).alias("_best")
    out = cand.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def asof_latest(
    left_keys: DataFrame,
    right: DataFrame,
    by: str,
    left_on: str,
    right_on: str,
    tie: str,
    values: Sequence[str],
    strict: bool,
) -> DataFrame:
    """For each distinct (``by``, ``left_on``) of ``left_keys``, the values of the ``right`` row of the
    same ``by`` with the latest ``right_on`` before (``strict``) or on ``left_on``; ties go to the
    greatest ``tie``. Keys without such a row are absent, so a left join back gives NULLs.

    The match is an equi-join on ``by`` with a range condition, then an aggregate per left key; the
    aggregate pre-aggregates map-side and AQE splits a skewed join partition.
    """
    lk = left_keys.select(by, left_on).filter(F.col(left_on).isNotNull()).distinct()
    r = right.select(by, right_on, tie, *values).filter(F.col(right_on).isNotNull())
    r = r.withColumnRenamed(by, "_by")
    cond = (lk[by] == r["_by"]) & (
        (r[right_on] < lk[left_on]) if strict else (r[right_on] <= lk[left_on])
    )
    matched = lk.join(r, cond, "inner")
    best = F.max(F.struct(F.col(right_on).alias("_d"), F.col(tie).alias("_t"), *[F.col(v) for v in values]))
    agg = matched.groupBy(by, left_on).agg(best.alias("_best"))
    return agg.select(by, left_on, *[F.col(f"_best.{v}").alias(v) for v in values])


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row (NULL keys are never orphans)."""
    keys = child.select(F.col(fk).alias("key")).filter(F.col("key").isNotNull()).distinct()
    parents = parent.select(F.col(pk).alias("key")).filter(F.col("key").isNotNull()).distinct()
    return keys.join(parents, "key", "left_anti")


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df``. At most ``1 / share`` keys qualify, so
    the result has a proven size bound and may be broadcast. Counting combines map-side."""
    total = df.agg(F.count(F.lit(1)).alias("n")).scalar()
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= F.lit(share) * total).select(key, F.lit(True).alias("_hot"))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    share: float = 0.01,
    salts: int = 64,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` when one key may hold a large share of ``big``.

    Keys holding at least ``share`` of ``big`` are hot: their ``big`` rows are spread over ``salts``
    buckets by a hash of the whole row (deterministic, so a recomputed task salts the same way) and
    their ``small`` rows are copied into every bucket. Other keys use bucket 0. Each ``big`` row
    still meets every matching ``small`` row exactly once, so inner and left joins keep their
    meaning, and no task receives more than about ``1 / salts`` of a hot key.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot_keys(big, key, share))
    b = big.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))).otherwise(F.lit(0).cast("long")),
    ).drop("_hot")
    s = small.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))),
    ).drop("_hot")
    return b.join(s, [key, "_salt"], how).drop("_salt")
