"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to it when it lies within a cap around that direction. The
directions form a product code: the rotated vector is cut in blocks, each block has a small codebook, and
a direction is one code word from each. That structure lets a vector find all its filters by combining
sorted blocks, without trying every direction. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.llm.components import components
from hrforge.session import checkpoint

BLOCKS = 3
PER_VECTOR = 20  # filters that a vector has on average
LEAST = 16  # filters that every vector has at least
PER_FILTER = 300  # vectors that a filter has on average
TILE = 1500  # vectors of a filter that are compared at a time


class ProductCode:
    """``words`` code words in each of the blocks; all draws follow from the seed."""

    def __init__(self, width: int, words: int, seed: int = 13):
        rng = np.random.default_rng(seed)
        self.turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        self.cuts = np.array_split(np.arange(width), min(BLOCKS, width))
        self.books = []
        for cut in self.cuts:
            book = rng.normal(size=(words, len(cut)))
            self.books.append(book / np.linalg.norm(book, axis=1, keepdims=True) * np.sqrt(len(cut) / width))
        self.words = words
        probe = rng.normal(size=(4000, width))
        probe /= np.linalg.norm(probe, axis=1, keepdims=True)
        picks = np.stack([rng.integers(0, words, 4000 * 50) for _ in self.cuts])
        sums = sum(np.repeat(probe @ self.turn[:, cut] @ book.T, 50, axis=0)[np.arange(4000 * 50), pick] for cut, book, pick in zip(self.cuts, self.books, picks, strict=True))
        share = min(0.5, PER_VECTOR / words ** len(self.cuts))
        self.cap = float(np.quantile(sums, 1 - share))

    def filters(self, vector: np.ndarray) -> np.ndarray:
        """Numbers of all directions whose inner product with the unit ``vector`` reaches the cap. Where the
        code is thin, the cap widens until the vector has LEAST filters."""
        turned = vector @ self.turn
        scores = [book @ turned[cut] for cut, book in zip(self.cuts, self.books, strict=True)]
        orders = [np.argsort(-s) for s in scores]
        ranked = [s[o] for s, o in zip(scores, orders, strict=True)]
        best_rest = np.cumsum([r[0] for r in ranked[::-1]])[::-1].tolist()[1:] + [0.0]
        cap = self.cap
        while True:
            sums, codes = np.zeros(1), np.zeros(1, np.int64)
            for order, own, rest in zip(orders, ranked, best_rest, strict=True):
                reach = np.searchsorted(-own, -(cap - rest - sums), "right")  # code words that can still get there
                at = np.repeat(np.arange(len(sums)), reach)
                place = np.arange(len(at)) - np.repeat(np.cumsum(reach) - reach, reach)
                sums, codes = sums[at] + own[place], codes[at] * self.words + order[place]
            if len(codes) >= min(LEAST, self.words ** len(self.cuts)):
                return np.sort(codes)
            cap -= 0.02


def _usable(vector: np.ndarray | None, width: int) -> np.ndarray | None:
    """The vector at unit length, or None if it can't be compared."""
    if vector is None or len(vector) != width:
        return None
    v = np.asarray(vector, np.float64)
    top = np.abs(v).max() if len(v) else 0
    if not np.isfinite(top) or top == 0:
        return None
    v = v / top
    return v / np.sqrt(v @ v)


def _smallest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids on the links (a, b), sorted, and for each the smallest id that these links reach from it."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return ids, ids[root]


def _meet(members: pd.DataFrame, others: pd.DataFrame, filter_id: int, same: bool, cosine: float) -> pd.DataFrame:
    """Compares the vectors of two tiles of a filter. A pair counts in the first filter it shares; a
    link to the smallest vector that the links of both tiles reach stands for all of them when components are sought."""
    a, b = (np.array([np.frombuffer(v) for v in part["unit"]]) for part in (members, others))
    linked = a @ b.T >= cosine
    if same:
        np.fill_diagonal(linked, False)
    left, right = np.nonzero(linked)
    if not len(left):
        return pd.DataFrame({"id": [], "links": [], "least": []}).astype("int64")
    rows, cols = np.unique(left), np.unique(right)
    earlier: dict[int, int] = {}
    lists = [[np.frombuffer(f, np.int64) for f in part["filters"].iloc[i]] for part, i in ((members, rows), (others, cols))]
    for f in np.unique(np.concatenate([x[x < filter_id] for x in lists[0]] or [np.empty(0, np.int64)])).tolist():
        earlier[f] = len(earlier)
    marks = [np.zeros((len(x), len(earlier) + 1), np.float32) for x in lists]
    for mark, own in zip(marks, lists, strict=True):
        for i, x in enumerate(own):
            mark[i, [earlier[f] for f in x[x < filter_id].tolist() if f in earlier]] = 1
    fresh = linked[np.ix_(rows, cols)] & (marks[0] @ marks[1].T == 0)
    copies = others["copies"].to_numpy()[cols]
    own = members["id"].to_numpy()
    reached, least = _smallest(own[left], others["id"].to_numpy()[right])
    return pd.DataFrame({"id": own[rows], "links": fresh @ copies, "least": least[np.searchsorted(reached, own[rows])]})


def near_duplicates(spark: SparkSession, vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links (other vectors with a cosine of at least ``cosine``), component_id (smallest vec_id
    reachable over links) and kept (whether the vector is that one) for every row of ``vectors``
    (vec_id, embedding; other columns are ignored).

    Vectors that are NULL, zero, of another width than most, or hold a NULL or a non-finite component
    have no links. Equal vectors are linked with each other. An empty table gives an empty result.
    """
    vectors = vectors.select("vec_id", "embedding")
    widths = vectors.where("embedding IS NOT NULL").groupBy(F.size("embedding").alias("width")).count()
    top = widths.orderBy(F.desc("count"), "width").first()
    width, count = (top["width"], top["count"]) if top else (0, 0)
    if not width:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # directions grow with the table, so a filter holds about as many vectors at any size
    words = max(4, round((count * PER_VECTOR / PER_FILTER) ** (1 / min(BLOCKS, width))))

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = [None if x is None or None in x else _usable(np.array(x, np.float64), width) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([None if u is None else u.tobytes() for u in unit], pa.binary())], names=["vec_id", "unit"])

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = ProductCode(width, words)
        for batch in batches:
            found = [code.filters(np.frombuffer(u)) for u in batch.column(1).to_pylist()]
            own = [f.tobytes() for f in found]
            for at in range(0, len(found), 2000):
                sizes = [len(f) for f in found[at : at + 2000]]
                rows = pa.array(np.repeat(np.arange(at, at + len(sizes)), sizes))
                columns = [c.take(rows) for c in (*batch.columns, pa.array(own, pa.binary()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(found[at : at + 2000]), pa.int64())], names=["id", "unit", "copies", "filters", "filter"])

    known = checkpoint(spark, vectors.mapInArrow(units, "vec_id long, unit binary"), "vectors")
    distinct = known.where("unit IS NOT NULL").groupBy("unit").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = checkpoint(spark, distinct.select("id", "unit", "copies"), "vectors")
    members = distinct.mapInArrow(filtered, "id long, unit binary, copies long, filters binary, filter long")
    # a filter with many vectors is compared tile by tile, each pair of tiles in a group of its own
    tiles = members.groupBy("filter").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    members = members.join(tiles, "filter").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    own_pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.col("tile").alias("a"), t.alias("b"), F.lit(True).alias("left")))
    other_pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(t.alias("a"), F.col("tile").alias("b"), F.lit(False).alias("left")))
    sent = members.select("id", "unit", "copies", "filters", "filter", F.explode(F.concat(own_pairs, F.filter(other_pairs, lambda p: p["a"] != p["b"]))).alias("p")).select("*", "p.*").drop("p")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        same = group["a"].iloc[0] == group["b"].iloc[0]
        left = group[group["left"]]
        right = left if same else group[~group["left"]]
        if left.empty or right.empty or same and len(left) < 2:
            return pd.DataFrame({"id": [], "links": [], "least": []}).astype("int64")
        return _meet(left, right, int(group["filter"].iloc[0]), same, cosine)

    met = checkpoint(spark, sent.groupBy("filter", "a", "b").applyInPandas(compare, "id long, links long, least long"), "meetings")
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    found = components(spark, met.select(F.col("id").alias("a"), F.col("least").alias("b")).distinct())
    same = distinct.join(links, "id", "left").join(found, F.col("id") == F.col("vertex"), "left")
    same = same.select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return known.join(same, "unit", "left").select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
