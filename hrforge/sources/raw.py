"""Readers for the raw HR tables.

Tables are stored one Parquet dataset per table, ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(root: str, name: str, suffix: str = ".parquet") -> str:
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, suffix: str = ".parquet", declared: bool = True) -> DataFrame:
    """One lazy Parquet scan; filters and column pruning reach the file reader. With ``declared``
    the table is read under its declared schema, so no file footer is read to infer one."""
    reader = spark.read.schema(RAW_SCHEMAS[name]) if declared and name in RAW_SCHEMAS else spark.read
    return reader.parquet(table_path(root, name, suffix))


def coerce_date(col: str | Column, lenient: bool) -> Column:
    """Parse an ISO date; strict parsing fails the job on a bad value, lenient parsing yields NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c) if lenient else F.to_date(c)


def coerce(df: DataFrame, name: str, lenient: bool = False) -> DataFrame:
    """Cast text columns of an export to the table's declared types. Dates parse strictly (a bad
    value fails the job) unless ``lenient``, where a bad date becomes NULL; booleans read
    ``True``/``False`` and keep NULL for an empty field."""
    out = []
    for f in RAW_SCHEMAS[name].fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "date":
            out.append(coerce_date(c.cast("string"), lenient).alias(f.name))
        elif f.dataType.typeName() == "boolean":
            out.append(F.when(F.lower(F.trim(c.cast("string"))) == "true", True)
                       .when(F.lower(F.trim(c.cast("string"))) == "false", False).alias(f.name))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    return df.select(*out)


def require(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job on a NULL in any of ``columns`` (the Parquet and CSV readers do not enforce
    nullability themselves)."""
    return df.select(
        *[
            F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}"))).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
    )


class RawTables:
    """Lazy handles on the raw tables below one folder.

    ``RawTables(spark, root).employees`` is a Parquet scan; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root
        self.suffix = suffix

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        return read_table(self.spark, self.root, name, self.suffix)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in RAW_TABLES}

    departments = cached_property(lambda self: self.table("departments"))
    jobs = cached_property(lambda self: self.table("jobs"))
    locations = cached_property(lambda self: self.table("locations"))
    employees = cached_property(lambda self: self.table("employees"))
    workforce_events = cached_property(lambda self: self.table("workforce_events"))
    compensation = cached_property(lambda self: self.table("compensation"))
    performance_ratings = cached_property(lambda self: self.table("performance_ratings"))
    survey_responses = cached_property(lambda self: self.table("survey_responses"))
    succession_plan = cached_property(lambda self: self.table("succession_plan"))
    employee_updates = cached_property(lambda self: self.table("employee_updates"))
