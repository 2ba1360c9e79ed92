"""Loading the raw HR tables into the raw layer.

Each table is checked against its declared schema (names and types) and its REQUIRED columns before
anything is written. A table that fails writes nothing, so its earlier copy stays as it was; a table
that passes replaces its copy in full with exactly the input rows. Rerunning the load, also after a
stop part way, converges on the same tables and the same report.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.sources.raw import read_table
from hrforge.sources.schemas import RAW_SCHEMAS, RAW_TABLES, required_columns
from hrforge.sources.sinks import publish

REPORT_SCHEMA = "table_name string, loaded boolean, row_count bigint"


def schema_matches(df: DataFrame, table: str) -> bool:
    want = [(f.name.lower(), f.dataType) for f in RAW_SCHEMAS[table].fields]
    have = [(f.name.lower(), f.dataType) for f in df.schema.fields]
    return want == have


def load_table(df: DataFrame, table: str, root: str) -> tuple[bool, int]:
    """Validate one table and, if it passes, replace its raw-layer copy. Returns (loaded, rows).

    One aggregate counts the rows and the NULLs in every REQUIRED column."""
    if not schema_matches(df, table):
        return False, 0
    req = required_columns(table)
    stats = df.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in req]).first()
    if any(stats[c] for c in req):
        return False, 0
    publish(df, root, "raw", table)
    return True, int(stats["n"])


def raw_load(spark: SparkSession, source_dir: str, warehouse_root: str) -> DataFrame:
    """Load the ten raw tables from ``source_dir`` and report, per table, whether it loaded and how
    many rows it holds."""
    report = []
    for table in RAW_TABLES:
        try:
            df = read_table(spark, source_dir, table, declared=False)
        except AnalysisException:
            report.append((table, False, 0))
            continue
        loaded, rows = load_table(df, table, warehouse_root)
        report.append((table, loaded, rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)
