"""Type 2 history by column comparison, on plain Parquet.

Loads are applied in time order. For one key, a load opens a new version when the key is new or a
tracked column differs (NULL equal to NULL) from the open version; other changes, and loads that
omit the key, change nothing. Because the open version always carries the tracked values of the last
applied load for its key, a whole sequence of loads can be applied at once with a window over each
key's loads: a version starts wherever the tracked values differ from the key's previous load, and
ends where the next version starts. The result equals applying the loads one by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END_TS = dt.datetime(9999, 12, 31, 0, 0, 0)


def open_end() -> Column:
    """9999-12-31 00:00:00 UTC, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(int((dt.date(9999, 12, 31) - dt.date(1970, 1, 1)).days) * 86400))


def load_groups(rows: DataFrame, key: str, at: str) -> DataFrame:
    """One row per (key, load) with the load's row for that key and ``_same``: whether every row the
    load sent for the key is identical (exact repeats count once). A key's rows in a load are all
    equal exactly when their smallest and largest values agree, so one aggregate decides it."""
    cols = [c for c in rows.columns if c not in (key, at)]
    row = F.struct(*[F.col(c) for c in cols])
    agg = rows.groupBy(key, at).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.select(key, at, *[F.col(f"_lo.{c}").alias(c) for c in cols], F.col("_lo").eqNullSafe(F.col("_hi")).alias("_same"))


def _changed(tracked: Sequence[str], w: Window) -> Column:
    diff = F.lit(False)
    for c in tracked:
        diff = diff | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return F.lag(F.lit(1)).over(w).isNull() | diff


def apply_loads(
    loads: DataFrame,
    key: str,
    at: str,
    tracked: Sequence[str],
    columns: Sequence[str],
    opened: DataFrame | None = None,
) -> DataFrame:
    """Apply every load in ``loads`` (one row per key and load time ``at``) to the versions ``opened`` so far
    in ``at`` order. ``columns`` are the carried columns, tracked ones included. Returns these and the new
    versions with ``valid_from`` and ``valid_to``; open versions end at 9999-12-31. Versions closed
    earlier never change, so they aren't needed.

    Loads must be later than every version in ``opened``.
    """
    cols = list(columns)
    rows = loads.select(key, *cols, F.col(at).alias("valid_from"))
    if opened is not None:
        rows = opened.select(key, *cols, "valid_from").unionByName(rows)
    w = Window.partitionBy(key).orderBy("valid_from")
    versions = rows.withColumn("_start", _changed(tracked, w)).filter(F.col("_start"))
    return versions.select(key, *cols, "valid_from", F.coalesce(F.lead("valid_from").over(w), open_end()).alias("valid_to"))
