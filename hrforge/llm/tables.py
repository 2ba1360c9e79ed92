"""Reading corpus tables and the split of documents into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of all documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of ``key``, so the same rows come out of every run and
    any order of the table. Spark keeps only ``limit`` rows per task on the way."""
    return rows.orderBy(F.xxhash64(key), key).limit(limit)
