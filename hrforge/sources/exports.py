"""CSV exports of the raw tables, and loading such files into the raw layer.

Files have a header and UTF-8 text; NULL, NaN and empty text are empty fields, booleans read True and
False, timestamps carry microseconds and their offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from hrforge.operators.infer import infer_types
from hrforge.sources.raw import RawTables
from hrforge.sources.schemas import RAW_SCHEMAS, required_columns
from hrforge.sources.sinks import publish, read_published

# Quotes inside a field are doubled; blanks and line breaks inside a field belong to it.
FORMAT = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}
TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROWS_PER_FILE = 250_000  # a file with line breaks inside fields is read in one piece
LENIENT = {"exit_date"}  # a value that is no date becomes NULL


def _text(field: StructField) -> Column:
    c, kind = F.col(field.name), field.dataType.typeName()
    if kind == "boolean":
        c = F.when(c, "True").when(~c, "False")
    elif kind == "timestamp":
        c = F.date_format(c, TIMESTAMP)
    elif kind == "double":
        c = F.when(~F.isnan(c), c)
    return c.cast("string").alias(field.name)


def _typed(field: StructField) -> Column:
    """The field's value, NULL where its text isn't of the declared type."""
    c, kind = F.col(field.name), field.dataType.typeName()
    if kind == "boolean":
        return F.when(c == "True", True).when(c == "False", False)
    if kind == "date":
        return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c).try_cast("date")
    return c.try_cast(field.dataType)


def export_csv(df: DataFrame, table: str, path: str) -> None:
    """Write one raw table as CSV files to the new folder ``path``."""
    df.select([_text(f) for f in RAW_SCHEMAS[table].fields]).write.options(**FORMAT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def load_csv(spark: SparkSession, path: str, table: str, root: str) -> bool:
    """Replace the raw-layer copy of ``table`` by the CSV files in ``path``. False, with the earlier copy
    left as it is, if the header differs from the declared columns, a value isn't of its column's
    type or a required field is empty."""
    fields = RAW_SCHEMAS[table].fields
    schema = ", ".join(f"`{name}` string" for name in [*(f.name for f in fields), "_more"])
    text = spark.read.options(**{**FORMAT, "header": False}, multiLine=True).schema(schema).csv(path)
    # every file begins with the header; a longer row fills one column more
    is_header = reduce(Column.__and__, [F.lower(F.col(f.name)).eqNullSafe(f.name.lower()) for f in fields])
    wrong = [F.col(f.name).isNotNull() & _typed(f).isNull() for f in fields if f.name not in LENIENT]
    wrong += [F.col(c).isNull() for c in required_columns(table)]
    found = text.agg(
        F.count_distinct("_metadata.file_path").alias("files"), F.count_if(is_header).alias("headers"), F.count("_more").alias("longer"),
        F.count_if(~is_header & reduce(Column.__or__, wrong)).alias("wrong"),
    ).first()
    if not found["files"] or found["headers"] != found["files"] or found["longer"] or found["wrong"]:
        return False
    publish(text.where(~is_header).select([_typed(f).alias(f.name) for f in fields]), root, "raw", table)
    return True


def column_types(spark: SparkSession, files: dict[str, str | list[str]]) -> DataFrame:
    """The narrowest type that fits each column of CSV exports, beside the declared one and the values that
    break it. ``files`` gives the files or folders of each raw table, which count together."""
    found = []
    for table, paths in files.items():
        text = spark.read.options(**FORMAT, multiLine=True).csv(paths)
        declared = {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[table].fields}
        found.append(infer_types(text, declared).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.union, found)


def describe(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: its type, the table's rows, NULLs and distinct values."""
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"filled_{i}") for i, c in enumerate(names)],
        *[F.count_distinct(F.col(c)).alias(f"distinct_{i}") for i, c in enumerate(names)],
    )
    columns = [
        F.struct(
            F.lit(table.lower()).alias("table_name"), F.lit(f.name.lower()).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"filled_{i}")).alias("null_count"), F.col(f"distinct_{i}").alias("distinct_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*columns)))


def csv_round_trip(raw: RawTables, files: str, root: str) -> DataFrame:
    """Export all raw tables below ``files``, load the files into the raw layer below ``root`` and describe
    what was loaded."""
    found = None
    for table, df in raw.all().items():
        export_csv(df, table, f"{files}/{table}")
        if load_csv(raw.spark, f"{files}/{table}", table, root):
            rows = describe(read_published(raw.spark, root, "raw", table, RAW_SCHEMAS[table]), table)
            found = rows if found is None else found.unionByName(rows)
    if found is None:
        raise ValueError("no table could be loaded")
    return found
