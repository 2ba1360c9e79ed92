"""The tree of all shared beginnings of conversations.

Each distinct sequence of first turns is a node. To sum over subtrees of any depth, every node gets an arc that
enters and one that leaves it, each pointing to the arc that follows on a walk around the tree. Ranking that
list gives the arcs their places on the walk; a subtree then is a stretch of places, and its sums
are differences of prefix sums.

The list is ranked by contraction: in each round, arcs of locally least hash are merged into the arc before them,
which leaves about two thirds, until ``SMALL`` arcs are left; then the merged arcs get their places back, round by
round. Each round is written below the shared checkpoint folder. Groups that could grow with the table, such as
the children of one node, are split into about as many parts as a part has rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hrforge.session import checkpoint

SMALL = 1 << 16  # a list of at most so many arcs is walked in one go
IDS = 256  # conversation ids that are joined to one text at a time


def turn_keys(turns: DataFrame) -> DataFrame:
    """conv_id, turn, two hashes of role and text, and the number of words of every row of ``turns`` (conv_id,
    turn, role, text; other columns are ignored). A NULL role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return turns.select("conv_id", "turn", F.xxhash64(role, text).alias("key_a"), F.xxhash64(F.lit(1), text, role).alias("key_b"), words.alias("words"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: keys (a, b) of its first turns and (up_a, up_b) of those but the last."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "key_a", "key_b", "words")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.withColumn("depth", F.row_number().over(by_turn)).withColumn("last", F.lead(F.lit(1)).over(by_turn).isNull())
    for name, salt in (("a", 2), ("b", 3)):
        # the turns' hashes depend on their place, so their exclusive or stands for the sequence
        rows = rows.withColumn("own", F.xxhash64(F.lit(salt), "depth", "key_a", "key_b"))
        rows = rows.withColumn(name, F.bit_xor("own").over(so_far)).withColumn(f"up_{name}", F.col(name).bitwiseXOR(F.col("own")))
    return rows.select("conv_id", "depth", "last", "a", "b", "up_a", "up_b", "words")


def _nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    one = prefixes.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("words").alias("words"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
    )
    zero = lambda name: F.lit(0).cast("long").alias(name)
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(zero("a"), zero("b"), "conv_id", F.lit(0).alias("depth"), "n_convs", zero("words"), zero("up_a"), zero("up_b"))
    return one.union(root).withColumn("node", F.monotonically_increasing_id())


def _linked(nodes: DataFrame, parts: int) -> DataFrame:
    """All nodes with their parent's conv_id, number of children, first child and the arc after leaving them.
    Siblings are linked within each of ``parts`` parts, and the parts of a parent with each other."""
    up = ["up_a", "up_b"]
    children = nodes.where("depth > 0").withColumn("part", F.pmod(F.xxhash64("node"), F.lit(parts)))
    siblings, whole = Window.partitionBy(*up).orderBy("part"), Window.partitionBy(*up)
    slots = children.groupBy(*up, "part").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("held"))
    slots = slots.select(
        *up, "part", "head", F.lead("head").over(siblings).alias("next_head"), F.lag("head").over(siblings).isNull().alias("is_first"),
        F.sum("held").over(whole).alias("n_children"),
    )
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    slots = slots.join(parents, up)
    next_one = F.lead("node").over(Window.partitionBy(*up, "part").orderBy("node"))
    after = F.coalesce(2 * next_one, 2 * F.col("next_head"), 2 * F.col("parent") + 1)
    children = children.join(slots.select(*up, "part", "next_head", "parent", "parent_conv_id"), [*up, "part"]).select("node", "parent_conv_id", after.alias("after"))
    firsts = slots.where("is_first").select(F.col("parent").alias("node"), "n_children", F.col("head").alias("first_child"))
    return nodes.drop(*up).join(children, "node", "left").join(firsts, "node", "left").fillna(0, ["n_children"])


def _walk(arcs: pa.Table) -> pa.Table:
    """Places of a short list's arcs."""
    after = dict(zip(arcs["arc"].to_pylist(), zip(arcs["next"].to_pylist(), arcs["length"].to_pylist(), strict=True), strict=True))
    arc = next(iter(after.keys() - {n for n, _ in after.values()}), None)
    order, places, place = [], [], 0
    while arc is not None:
        order.append(arc)
        places.append(place)
        arc, length = after[arc]
        place += length
    return pa.table({"arc": pa.array(order, pa.int64()), "place": pa.array(places, pa.int64())})


def places(spark: SparkSession, arcs: DataFrame) -> DataFrame:
    """(arc, place) for every arc of one list, given as (arc, next) with unique arcs; the last has no next.
    Places count from 0."""
    arcs = checkpoint(spark, arcs.select("arc", "next", F.lit(1).cast("long").alias("length")), "tour")
    rounds = []
    while arcs.count() > SMALL:
        least = lambda arc: F.xxhash64(F.lit(len(rounds)), arc)
        lower = F.col("next").isNull() | (least(F.col("arc")) < least(F.col("next")))
        # an arc is merged into the one before it if its hash is below that of both neighbours
        low = arcs.where(lower).select(F.col("arc").alias("low"), F.col("next").alias("low_next"), F.col("length").alias("low_length"))
        met = arcs.where(~lower).join(low, F.col("next") == F.col("low"), "full")
        both, alone = F.col("arc").isNotNull() & F.col("low").isNotNull(), F.col("arc").isNull()
        met = met.select(
            F.coalesce("arc", "low").alias("arc"), F.when(both | alone, F.col("low_next")).otherwise(F.col("next")).alias("next"),
            (F.coalesce("length", F.lit(0)) + F.coalesce("low_length", F.lit(0))).alias("length"),
            F.when(both, F.col("low")).alias("merged"), F.when(both, F.col("length")).alias("offset"),
        )
        rounds.append(checkpoint(spark, met, "tour"))
        arcs = rounds[-1].select("arc", "next", "length")
    found = spark.createDataFrame(_walk(arcs.toArrow()), "arc long, place long")
    for met in reversed(rounds):
        own, merged = F.struct("arc", "place"), F.struct(F.col("merged").alias("arc"), (F.col("place") + F.col("offset")).alias("place"))
        both = F.when(F.col("merged").isNotNull(), F.array(own, merged)).otherwise(F.array(own))
        found = checkpoint(spark, met.join(found, "arc").select(F.explode(both).alias("p")).select("p.arc", "p.place"), "tour")
    return found


def _subtree_sums(tree: DataFrame, found: DataFrame, parts: int) -> DataFrame:
    """n_leaves and saved_tokens of the subtree below and with each node."""
    leaf, saving = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    values = tree.select("node", leaf.alias("leaf"), saving.alias("saving"))
    rows = found.select("place", F.shiftright("arc", 1).alias("node"), (F.col("arc") % 2 == 0).alias("enters")).join(values, "node")
    own = lambda name: F.when(F.col("enters"), F.col(name)).otherwise(0)
    rows = rows.withColumn("part", F.floor(F.col("place") / (2 * parts)))  # as many places in a part as there are parts
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum(own("leaf")).alias("leaves"), F.sum(own("saving")).alias("savings"))
    totals = totals.select("part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("leaves", "savings")])
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.join(totals, "part")
    rows = rows.select("node", "leaf", "saving", (F.col("leaves_before") + F.sum(own("leaf")).over(inside)).alias("leaves"), (F.col("savings_before") + F.sum(own("saving")).over(inside)).alias("savings"))
    across = lambda total, first: F.max(total) - F.min(total) + F.min(first)
    return rows.groupBy("node").agg(across("leaves", "leaf").alias("n_leaves"), across("savings", "saving").alias("saved_tokens"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of rows with the same keys."""
    key, digest, done = None, None, []
    for batch in batches:
        for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (a, b) == key:
                digest.update(b",")
            else:
                done += [(*key, digest.hexdigest())] if key else []
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _rows(done)
        done = []
    yield _rows([(*key, digest.hexdigest())] if key else [])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "ends_sha256"])


def _ends(ends: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node, in their order."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    some = ends.groupBy("a", "b", F.floor(F.col("conv_id") / IDS).alias("block")).agg(ids.alias("ids"))
    some = some.repartition("a", "b").sortWithinPartitions("a", "b", "block")
    return some.select("a", "b", "ids").mapInArrow(_digests, "a long, b long, ends_sha256 string")


def build(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of conversations. ``turns`` comes from ``turn_keys``; ``conversations`` (conv_id)
    may name conversations without turns, which belong to the root alone.

    conv_id (smallest one that starts with the node's turns) and depth identify a node. parent_conv_id is
    that of its parent; n_convs counts the conversations that start with it, n_children its children, n_leaves
    the childless nodes in its subtree, itself included. saved_tokens sums, over the subtree, the words of each
    node's last text once for every conversation but the first: what sharing the beginnings saves.
    ends_sha256 is the digest of the ids of the conversations that end there, ascending and comma-joined.

    Turns are in order of turn, NULL first, and by their hashes where that is equal; repeated rows count as
    turns of their own. Empty tables give no rows.
    """
    prefixes = checkpoint(spark, _prefixes(turns), "prefixes")
    own = prefixes.where("depth = 1").select("conv_id")
    everyone = (own if conversations is None else own.union(conversations.select("conv_id"))).distinct()
    nodes = checkpoint(spark, _nodes(prefixes, everyone), "nodes")
    parts = max(1, round(nodes.count() ** 0.5))
    tree = checkpoint(spark, _linked(nodes, parts), "tree")
    enter = F.struct((2 * F.col("node")).alias("arc"), F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("next"))
    leave = F.struct((2 * F.col("node") + 1).alias("arc"), F.col("after").alias("next"))
    sums = _subtree_sums(tree, places(spark, tree.select(F.explode(F.array(enter, leave)).alias("arc")).select("arc.*")), parts)
    silent = everyone.join(own, "conv_id", "left_anti").select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id")
    ends = _ends(prefixes.where("last").select("a", "b", "conv_id").union(silent))
    out = tree.join(sums, "node").join(ends, ["a", "b"], "left")
    return out.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
