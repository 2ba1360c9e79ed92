"""Code rules of the HR data: survey categories, potential flags, pay bands, sentinels and a stable
key hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values for NULL keys in the Type 2 history and the dimensions.
NO_DEPT = "__NO_DEPT__"
NO_MGR = "__NO_MGR__"
NO_LOC = "__NO_LOC__"
SENTINEL_NAME = "Sentinel — source NULL"

VOLUNTARY = "term_voluntary"
INVOLUNTARY = "term_involuntary"
HIRE = "hire"
TERM_TYPES = [VOLUNTARY, INVOLUNTARY]


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def enps_category(score: str | Column) -> Column:
    """PROMOTER from 9, PASSIVE from 7, else DETRACTOR; NULL for a NULL score."""
    s = _c(score)
    return F.when(s >= 9, "PROMOTER").when(s >= 7, "PASSIVE").when(s.isNotNull(), "DETRACTOR")


def potential_flag(rating: str | Column) -> Column:
    """HIGH for ratings 4-5, MID for 3, LOW for 1-2; no flag outside 1-5."""
    r = _c(rating)
    return F.when(r.isin(4, 5), "HIGH").when(r == 3, "MID").when(r.isin(1, 2), "LOW")


def pay_band(job_level: str | Column) -> Column:
    return F.concat(F.lit("BAND_"), _c(job_level))


def key_hash(key: str | Column) -> Column:
    """Integer value of the first 8 hex digits of the lower-case MD5 of the UTF-8 key."""
    return F.conv(F.substring(F.md5(_c(key).cast("binary")), 1, 8), 16, 10).cast("long")
