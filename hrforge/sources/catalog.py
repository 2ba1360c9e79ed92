"""Relations published by name: every layer is a namespace of Spark's catalog.

A table's rows are written to a new folder below the warehouse root, and only then does its name point to them. A
run that stops part way leaves the earlier rows under the name, and readers that started on them can finish.
Folders that no name points to any more are left to the storage's own clean-up.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.sources.sinks import table_location


class Catalog:
    """Publishes and reads relations as ``<prefix><layer>.<name>``. A prefix, such as a user's name, keeps
    trial runs apart from the shared layers."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark, self.root, self.prefix = spark, root, prefix

    def name(self, layer: str, relation: str) -> str:
        return f"{self.prefix}{layer}.{relation}"

    def _store(self, df: DataFrame, layer: str, relation: str) -> str:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION '{self.root}/{layer}'")
        path = f"{table_location(self.root, layer, relation)}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def _kind(self, name: str) -> str | None:
        """'table', 'view' or None if there is no such relation."""
        if not self.spark.catalog.tableExists(name):
            return None
        return "view" if self.spark.catalog.getTable(name).tableType == "VIEW" else "table"

    def table(self, df: DataFrame, layer: str, relation: str) -> DataFrame:
        """Store ``df`` and let the table of that name hold its rows, whatever was there before."""
        path, name = self._store(df, layer, relation), self.name(layer, relation)
        kind = self._kind(name)
        if kind == "table" and self.spark.table(name).schema == df.schema:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            if kind:
                self.spark.sql(f"DROP {kind} {name}")
            self.spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
        return self.spark.table(name)

    def view(self, query: str, layer: str, relation: str) -> DataFrame:
        """Let the view of that name run ``query`` on every read."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION '{self.root}/{layer}'")
        name = self.name(layer, relation)
        if self._kind(name) == "table":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return self.spark.table(name)

    def stored_view(self, df: DataFrame, layer: str, relation: str) -> DataFrame:
        """A view on rows computed once, for results that are too dear to compute on every read."""
        return self.view(f"SELECT {', '.join(df.columns)} FROM parquet.`{self._store(df, layer, relation)}`", layer, relation)

    def relations(self, layers: list[str]) -> DataFrame:
        """One row per relation of ``layers``: layer, relation_name, kind and row_count as read by name."""
        found = []
        for layer in layers:
            for t in self.spark.catalog.listTables(f"{self.prefix}{layer}"):
                if not t.isTemporary:
                    kind = "view" if t.tableType == "VIEW" else "table"
                    count = self.spark.table(self.name(layer, t.name)).agg(F.count(F.lit(1)).alias("row_count"))
                    found.append(count.select(F.lit(layer).alias("layer"), F.lit(t.name.lower()).alias("relation_name"), F.lit(kind).alias("kind"), "row_count"))
        return reduce(DataFrame.union, found)
