"""Streaming sources and a restartable sink for aggregates.

A stream reads the files of one table as they land in a folder. ``keep_latest`` stores the groups that a
micro-batch changed as one folder (``epoch=<id>``), rewritten as a whole if that batch is replayed after a
failure; the newest row of a group is its result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hrforge.sources.schemas import RAW_SCHEMAS


def read_table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files and folders named ``<table>*`` in ``folder`` (the table itself and any
    later deliveries such as ``<table>-<batch>.parquet``) under the table's declared schema; new
    files are picked up by later micro-batches."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*")


def keep_latest(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an aggregate over everything available now, then stop; each micro-batch stores the groups it
    changed below ``sink``. Restarting with the same checkpoint resumes after the last committed batch."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    query = (
        stream.writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest(spark: SparkSession, sink: str, schema: StructType, key: str) -> DataFrame:
    """The newest row of every group stored below ``sink`` (none before the first batch)."""
    try:
        rows = spark.read.schema(StructType([*schema, StructField("epoch", LongType())])).parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    rest = [c for c in schema.fieldNames() if c != key]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*rest), "epoch").alias("row"))
    return newest.select(key, "row.*").select(*schema.fieldNames())
