"""Near-duplicate texts by a forest of prefix trees over MinHash signatures.

Every text's set of word shingles gets one signature. Each tree reads the signature from another place on, so
sorting by it gives another order of the texts; texts that share the first values form a region of that tree.
Large regions are read deeper until their parts are small. In every part, texts next to each other in the order,
which have the longest prefix in common, are candidates, and so is each text with the part's most central one.
That makes a few pairs for each text and tree, however large a group of copies is. Candidates count as links
only if their full shingle sets overlap enough.

Texts that share a region but aren't connected yet are then searched exactly: two near texts always share one of their
rarest shingles. Only pairs between different components are compared there, as others change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrforge.llm.components import components
from hrforge.llm.wordhash import shingle_sets
from hrforge.session import checkpoint

TREES, DEPTH, LEVELS = 24, 4, (4, 7, 10, 14)
LARGE = 1000  # regions of more texts are read deeper, as far as LEVELS go, and then split by a hash
HOLDERS = 500  # texts with the same rare shingle that are paired in one task at a time
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(hashes: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[i : i + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _profiles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                # two independent 64-bit sums identify the set; equal sets give equal keys
                keys.append([int(np.bitwise_xor.reduce(s * _FACTORS[0]).view(np.int64)), int(s.sum(dtype=np.uint64).view(np.int64))] if len(s) else None)
                signatures.append(_signature(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1), words)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["id", "hashes"])

    return run


def _regions(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """A row for each text and each tree in which it shares its region: id, region, the part of the region that
    it is ordered in, and its place in the order."""
    read = texts.select("id", F.concat("signature", "signature").alias("twice"), F.explode(F.array(*map(F.lit, range(0, TREES * DEPTH, DEPTH)))).alias("tree"))
    keys = [F.xxhash64("tree", F.slice("twice", F.col("tree") + 1, n)).alias(f"k{n}") for n in LEVELS]
    rows = read.select("id", *keys, F.slice("twice", F.col("tree") + 1, LEVELS[-1]).alias("order"))
    part = F.col(f"k{LEVELS[0]}")
    for n in LEVELS:
        sizes = rows.groupBy(f"k{n}").agg(F.count(F.lit(1)).alias(f"size{n}"))
        sizes = sizes.where("size4 > 1") if n == LEVELS[0] else sizes.where(F.col(f"size{n}") > LARGE)
        rows = rows.join(sizes, f"k{n}", "inner" if n == LEVELS[0] else "left")
        if n != LEVELS[-1]:
            part = F.when(F.col(f"size{n}") > LARGE, F.col(f"k{LEVELS[LEVELS.index(n) + 1]}")).otherwise(part)
    pieces = F.ceil(F.coalesce(f"size{LEVELS[-1]}", F.lit(1)) / LARGE)
    part = F.xxhash64(part, F.pmod(F.xxhash64("id"), pieces))
    return checkpoint(spark, rows.select("id", F.col(f"k{LEVELS[0]}").alias("region"), F.col("size4").alias("size"), part.alias("part"), "order"), "regions")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b: neighbours in each order, and each text with the most central one of its part."""
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    ordered = Window.partitionBy("part").orderBy("order", "id")
    near = members.select("id", F.lead("id").over(ordered).alias("other"))
    middle = members.join(central, "id").groupBy("part").agg(F.max_by("id", F.struct("weight", "id")).alias("other"))
    pairs = near.union(members.join(middle, "part").select("id", "other")).where("id <> other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _chosen(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text with one member of its region, picked by a hash, if that belongs to another
    component. Texts too far from the centre of a large group of copies get another chance in each tree."""
    placed = members.select("id", "region").join(labels, "id")
    picked = placed.groupBy("region").agg(F.max_by(F.struct("id", "component"), F.xxhash64("region", "id")).alias("other"))
    pairs = placed.join(picked, "region").where("component <> other.component")
    return pairs.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def _unconnected(members: DataFrame, labels: DataFrame) -> DataFrame:
    """id and component of all texts that share a region with a text of another component."""
    placed = members.select("id", "region").join(labels, "id")
    mixed = placed.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed, "region").select("id", "component").distinct()


def _merged(spark: SparkSession, labels: DataFrame, links: DataFrame) -> DataFrame:
    """The components (id, component) after the texts of ``links`` (a, b) are joined."""
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}")), end)
    joined = components(spark, links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    joined = joined.select(F.col("vertex").alias("component"), F.col("component").alias("joined"))
    return checkpoint(spark, labels.join(joined, "component", "left").select("id", F.coalesce("joined", "component").alias("component")), "components")


def _across(spark: SparkSession, docs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``texts`` (id, component, n_shingles) in different components that share a rare shingle.

    Shingles found in one component only can't join two of them; they count as the rarest. A text whose share
    of rare shingles consists of these has no partner. The others go by how many texts hold them."""
    chosen = docs.join(texts.select(F.col("id").alias("doc_id")).hint("merge"), "doc_id", "left_semi")
    sets = chosen.mapInArrow(_sets(words), "id long, hashes array<long>")
    held = checkpoint(spark, sets.join(texts, "id").select("id", "component", "n_shingles", F.explode("hashes").alias("shingle")), "shingles")
    holders = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
    shared = held.join(holders.where("low < high").select("shingle", "n"), "shingle")
    own = shared.groupBy("id", "component", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    # at least percent of a text's shingles are in any text near enough, so one of the others and one more is
    alone = F.col("n_shingles") - F.size("shared")
    rarest = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1 - alone
    held = own.where(rarest > 0).select("id", "component", "n_shingles", alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), rarest.cast("int"))).alias("place", "s"))
    held = checkpoint(spark, held.select("id", "component", "n_shingles", "s.shingle", (F.col("n_shingles") - F.col("alone") - F.col("place")).alias("rest"), F.ceil(F.col("s.n") / HOLDERS).alias("parts")), "shingles")
    # a shingle with many holders is spread over several tasks
    side = lambda end: [F.col(c).alias(f"{name}_{end}") for c, name in (("component", "of"), ("n_shingles", "n"), ("rest", "rest"))]
    one = held.select("shingle", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.col("id").alias("a"), *side("a"))
    other = held.select("shingle", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("id").alias("b"), *side("b"))
    # two texts can't share more than what is left from their first common shingle on; near ones share enough there
    enough = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("n_a") + F.col("n_b"))
    return one.join(other, ["shingle", "part"]).where((F.col("of_a") < F.col("of_b")) & enough).select("a", "b").distinct()


def _confirmed(spark: SparkSession, docs: DataFrame, texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least ``percent``."""
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("signature").alias(f"sig_{end}"), F.col("n_shingles").alias(f"n_{end}")), end)
    # the share of equal values estimates the overlap within about 0.04; only pairs seven times that below the
    # limit are passed over, which a pair at the limit is once in a million million
    equal = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda x: x))
    likely = (equal >= int(TREES * DEPTH * (percent / 100 - 0.3))) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    pairs = checkpoint(spark, pairs.where(likely).select("a", "b"), "candidates")
    # texts meet the ids in a shuffle at any size; the ids grow with the table and aren't broadcast
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    sets = checkpoint(spark, docs.join(needed, "doc_id", "left_semi").mapInArrow(_sets(words), "id long, hashes array<long>"), "shingles")
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("hashes").alias(f"set_{end}")), end)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept (whether the
    document is that one) for every row of ``docs`` (doc_id, text; other columns are ignored).

    Two documents are linked when 100 x intersection >= ``percent`` x union of their sets of ``words``
    consecutive words. NULL texts and texts without words have empty sets and no links; a text with
    fewer words than a shingle is one shingle. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    profiles = docs.mapInArrow(_profiles(words), "doc_id long, n_shingles long, set_key array<long>, signature array<int>")
    profiles = checkpoint(spark, profiles, "profiles")
    first = profiles.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature"))
    first = checkpoint(spark, first, "sets")
    members = _regions(spark, first)
    labels = first.select("id", F.col("id").alias("component"))
    labels = _merged(spark, labels, _confirmed(spark, docs, first, _candidates(members), words, percent))
    labels = _merged(spark, labels, _confirmed(spark, docs, first, _chosen(members, labels), words, percent))
    hidden = checkpoint(spark, _unconnected(members, labels).join(first.select("id", "n_shingles"), "id"), "unconnected")
    labels = _merged(spark, labels, _confirmed(spark, docs, first, _across(spark, docs, hidden, words, percent), words, percent))
    same = first.join(labels, "id").select("set_key", "n_shingles", "component")
    out = profiles.join(same, ["set_key", "n_shingles"], "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
