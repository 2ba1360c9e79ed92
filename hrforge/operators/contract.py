"""Typed table contracts: column names, order and types, NOT NULL constraints and column tags.

A contract is enforced before publishing: a schema drift fails the build, and rows that break a NOT
NULL constraint go to a quarantine table instead of the published one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    mutability: str
    not_null: bool = False


@dataclass(frozen=True)
class Contract:
    columns: tuple[ColumnSpec, ...]
    identifiers: tuple[str, ...] = field(default_factory=tuple)
    label_class: str = "label"

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    def is_feature(self, spec: ColumnSpec) -> bool:
        return spec.mutability != self.label_class and spec.name not in self.identifiers


class ContractViolation(Exception):
    pass


def schema_drift(df: DataFrame, contract: Contract) -> list[str]:
    """Differences between ``df``'s columns and the contract: names, order and types."""
    want = [(c.name, c.dtype) for c in contract.columns]
    have = [(f.name, f.dataType) for f in df.schema.fields]
    problems = []
    if [n for n, _ in have] != [n for n, _ in want]:
        problems.append(f"columns {[n for n, _ in have]} differ from {[n for n, _ in want]}")
    for (hn, ht), (wn, wt) in zip(have, want):
        if hn == wn and ht != wt:
            problems.append(f"{hn}: {ht.simpleString()} is not {wt.simpleString()}")
    return problems


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Select the contract's columns in order, failing on a missing column or a type drift."""
    problems = schema_drift(df.select(*[c.name for c in contract.columns if c.name in df.columns]), contract)
    if problems:
        raise ContractViolation("; ".join(problems))
    return tag_columns(df.select(*[c.name for c in contract.columns]), contract)


def split_not_null(df: DataFrame, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Rows that satisfy every NOT NULL constraint, and the quarantined rest."""
    ok = F.lit(True)
    for name in contract.not_null:
        ok = ok & F.col(name).isNotNull()
    return df.filter(ok), df.filter(~ok)


def tag_columns(df: DataFrame, contract: Contract) -> DataFrame:
    """Attach each column's mutability class and feature flag as column metadata."""
    specs = {c.name: c for c in contract.columns}
    return df.select(
        *[
            F.col(n).alias(n, metadata={"mutability": specs[n].mutability, "is_feature": contract.is_feature(specs[n])})
            if n in specs
            else F.col(n)
            for n in df.columns
        ]
    )


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per failed constraint: ('schema', NULL, 0) for a schema drift and ('not_null', column,
    failing rows) per NOT NULL constraint that some row breaks. All counts come from one aggregate."""
    spark = df.sparkSession
    schema_row = spark.createDataFrame(
        [("schema", None, 0)] if schema_drift(df, contract) else [],
        "constraint string, column_name string, failing_rows bigint",
    )
    present = [n for n in contract.not_null if n in df.columns]
    if not present:
        return schema_row
    counts = df.agg(*[F.count_if(F.col(n).isNull()).alias(n) for n in present])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("long").alias("failing_rows")) for n in present])
        ).alias("c")
    ).select(F.lit("not_null").alias("constraint"), "c.column_name", "c.failing_rows")
    return schema_row.unionByName(stacked.filter(F.col("failing_rows") > 0))


def describe_contract(df_schema: T.StructType, contract: Contract) -> list[tuple]:
    """(column_name, ordinal, spark_type, mutability, is_feature) read from a tagged schema."""
    rows = []
    for i, f in enumerate(df_schema.fields, start=1):
        md = f.metadata or {}
        spec = next((c for c in contract.columns if c.name == f.name), None)
        mut = md.get("mutability", spec.mutability if spec else None)
        feat = md.get("is_feature", contract.is_feature(spec) if spec else None)
        rows.append((f.name, i, f.dataType.simpleString(), mut, feat))
    return rows
