"""Data tests. A test counts its failing rows; zero means it passes.

Row-level tests on one table (not NULL, accepted values, accepted range) are fused into a single
aggregate per table, so a table is scanned once however many tests it carries. Uniqueness of a key and
all relationships that refer to it are one aggregate per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_SCHEMA = "table_name string, column_name string, test string, failing_rows bigint"


@dataclass(frozen=True)
class Test:
    """One declared test. ``kind`` is not_null, unique, accepted_values, accepted_range or
    relationships; ``arg`` is the value set, the (lo, hi) range or the (parent table, parent key)."""

    table: str
    column: str
    kind: str
    arg: object = None
    where: str | None = None


def failing_condition(t: Test) -> Column:
    c = F.col(t.column)
    if t.kind == "not_null":
        cond = c.isNull()
    elif t.kind == "accepted_values":
        cond = c.isNotNull() & ~c.isin(*t.arg)
    elif t.kind == "accepted_range":
        lo, hi = t.arg
        cond = c.isNotNull() & ~c.between(lo, hi)
    else:
        raise ValueError(f"{t.kind} is not a row-level test")
    if t.where:
        cond = cond & F.expr(t.where)
    return cond


def _one_row_per_test(df: DataFrame, tests: Sequence[Test], failing: Sequence[Column]) -> DataFrame:
    """One row per test with its aggregate of ``df`` that counts the failing rows."""
    agg = df.agg(*[n.alias(f"_t{i}") for i, n in enumerate(failing)])
    items = [
        F.struct(F.lit(t.table).alias("table_name"), F.lit(t.column).alias("column_name"), F.lit(t.kind).alias("test"),
                 F.col(f"_t{i}").cast("long").alias("failing_rows"))
        for i, t in enumerate(tests)
    ]
    return agg.select(F.inline(F.array(*items)))


def key_counts(uses: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """(key, n0, n1, ...): for each non-NULL key value, its rows in each of the given columns. The columns meet in one
    aggregate, so no table is sorted or joined, and a value with very many rows sends one row per task."""
    rows = reduce(DataFrame.union, [df.select(F.col(c).alias("key"), F.lit(i).alias("use")) for i, (df, c) in enumerate(uses)])
    counts = [F.count_if(F.col("use") == i).alias(f"n{i}") for i in range(len(uses))]
    return rows.filter(F.col("key").isNotNull()).groupBy("key").agg(*counts)


def _orphaned(child: int) -> Column:
    """Over ``key_counts`` whose first column is the parent key: rows of column ``child`` without a parent row."""
    return F.coalesce(F.sum(F.when(F.col("n0") == 0, F.col(f"n{child}"))), F.lit(0))


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row with failing_rows: non-NULL child rows whose key has no parent row."""
    return key_counts([(parent, pk), (child, fk)]).agg(_orphaned(1).alias("failing_rows"))


def _key_tests(tables: dict[str, DataFrame], key: tuple[str, str], tests: Sequence[Test]) -> DataFrame:
    """Uniqueness of ``key`` (table and column), which fails once for each repeated value, and the relationships that
    refer to it, which fail once for each orphaned row."""
    uses = list(dict.fromkeys([key, *[(t.table, t.column) for t in tests]]))
    failing = [F.count_if(F.col("n0") > 1) if t.kind == "unique" else _orphaned(uses.index((t.table, t.column))) for t in tests]
    return _one_row_per_test(key_counts([(tables[t], c) for t, c in uses]), tests, failing)


def run_tests(tables: dict[str, DataFrame], tests: Sequence[Test]) -> DataFrame:
    """One row per test: table_name, column_name, test, failing_rows and passed."""
    by_table: dict[str, list[Test]] = {}
    by_key: dict[tuple[str, str], list[Test]] = {}
    for t in tests:
        if t.kind == "unique":
            by_key.setdefault((t.table, t.column), []).append(t)
        elif t.kind == "relationships":
            by_key.setdefault(t.arg, []).append(t)
        else:
            by_table.setdefault(t.table, []).append(t)
    parts = [_one_row_per_test(tables[table], ts, [F.count_if(failing_condition(t)) for t in ts]) for table, ts in by_table.items()]
    parts += [_key_tests(tables, key, ts) for key, ts in by_key.items()]
    out = reduce(DataFrame.union, parts)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def coverage(df: DataFrame, col: str, min_pct: float) -> DataFrame:
    """One row (non-NULL count, total, percent) when the share of non-NULL ``col`` is under
    ``min_pct``; no rows when it meets the floor or the input is empty."""
    agg = df.agg(F.count(col).alias("non_null_count"), F.count(F.lit(1)).alias("total"))
    pct = F.try_divide(F.lit(100.0) * F.col("non_null_count"), F.col("total"))
    return agg.select("non_null_count", "total", pct.alias("coverage_pct")).filter(F.col("coverage_pct") < F.lit(min_pct))


def violations_by_check(found: DataFrame, names: Sequence[str], n: int = 5) -> DataFrame:
    """One row per check of ``names``: violations (its rows in ``found``, which has the columns check and key) and
    sample_keys (its ``n`` smallest keys, ascending). Every task keeps only its own ``n`` best keys of a check
    before they are merged."""
    keys = found.groupBy("check", "key").agg(F.count(F.lit(1)).alias("_n"))
    place = F.row_number().over(Window.partitionBy("check").orderBy("key"))
    smallest = keys.filter(F.col("key").isNotNull()).withColumn("_place", place).filter(F.col("_place") <= n)
    smallest = smallest.groupBy("check").agg(F.sort_array(F.collect_list("key")).alias("sample_keys"))
    counts = keys.groupBy("check").agg(F.sum("_n").alias("violations"))
    checks = found.sparkSession.createDataFrame([(name,) for name in names], "check string")
    return checks.join(counts, "check", "left").join(smallest, "check", "left").select(
        "check", F.coalesce("violations", F.lit(0)).alias("violations"),
        F.coalesce("sample_keys", F.array().cast("array<string>")).alias("sample_keys"),
    )
