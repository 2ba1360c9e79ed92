"""Connected components of a graph held in a DataFrame.

Every round maps each vertex to the smallest vertex next to it, follows those pointers twice more and
contracts the edges, until none is left. Rounds are written below the shared checkpoint folder, so a
lost executor costs no earlier round, and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.session import checkpoint


def _follow(pointers: DataFrame) -> DataFrame:
    onward = pointers.select(F.col("vertex").alias("parent"), F.col("parent").alias("next"))
    return pointers.join(onward, "parent", "left").select("vertex", F.coalesce("next", "parent").alias("parent"))


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``edges`` (columns a, b, of type long): the smallest
    vertex reachable. Self-links and repeated edges do no harm; without edges the result is empty."""
    both = F.explode(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    edges = checkpoint(spark, edges.select("a", "b"), "links")
    labels = None
    while labels is None or not edges.isEmpty():
        near = edges.select(both.alias("e")).groupBy(F.col("e.a").alias("vertex")).agg(F.min("e.b").alias("least"))
        pointers = checkpoint(spark, near.select("vertex", F.least("vertex", "least").alias("parent")), "pointers")
        pointers = checkpoint(spark, _follow(_follow(pointers)), "pointers")
        if labels is None:
            labels = pointers.select("vertex", F.col("parent").alias("component"))
        else:
            step = pointers.select(F.col("vertex").alias("component"), "parent")
            labels = labels.join(step, "component", "left").select("vertex", F.coalesce("parent", "component").alias("component"))
        for end in ("a", "b"):
            step = pointers.select(F.col("vertex").alias(end), F.col("parent").alias("to"))
            edges = edges.join(step, end).drop(end).withColumnRenamed("to", end)
        edges = checkpoint(spark, edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return labels
