"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained, one on passages of ordinary texts, the other on the wording that
sets toxic texts apart, beside the same ordinary passages. A text is read in windows of a few words; a
window that the toxic dictionary shortens more than the ordinary one counts at each of several
thresholds. A calibration on labelled texts that the dictionaries have not seen turns those shares into a
probability. Nothing depends on the language: words that share a beginning support each other, so
inflected insults are learnt from few texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrforge.llm.tables import bounded_sample
from hrforge.session import checkpoint

WINDOW_WORDS = 4
ORDINARY_BYTES = 32768
TOXIC_BYTES = 4096
PASSAGES = 30_000  # ordinary passages that teach, at most, each of up to PASSAGE_CHARS
PASSAGE_CHARS = 256
STEM_CHARS = (4, 9)  # lengths of the word beginnings whose support is counted
EVIDENCE = 20.0  # least support of a word beginning, in units of log-likelihood
# Dictionaries and windows share this mark. It always matches, which pays the fixed cost of a
# compressed block, so that even one matching word in a window shows in its length.
_MARK = b"#0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ#"
_THRESHOLDS = (1, 2, 3, 4, 5, 6, 7)
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _contexts(texts: DataFrame) -> DataFrame:
    """toxic, word: a row for each different word before ``word`` in either kind of ``texts`` (toxic,
    text); copies of a text add nothing. Words are cut to twice the longest counted beginning."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = [w[: 2 * STEM_CHARS[1]] for w in _words(text)]
                pairs = list(set(zip(["", *words], words, strict=False)))
                before, word = [p[0] for p in pairs], [p[1] for p in pairs]
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(pairs), pa.int64()), pa.array(before, pa.string()), pa.array(word, pa.string())], names=["toxic", "before", "word"])

    seen = texts.select(F.col("toxic").cast("long"), "text").mapInArrow(run, "toxic long, before string, word string")
    return seen.distinct().select("toxic", "word")


def _passages(texts: DataFrame) -> DataFrame:
    """passage: the words of ``texts`` (text) in stretches of equal length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                words = " ".join(_words(text.as_py()))
                parts = [words[i : i + PASSAGE_CHARS] for i in range(0, len(words), PASSAGE_CHARS)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string())], names=["passage"])

    return texts.select("text").mapInArrow(run, "passage string").distinct()


def _telling_words(contexts: DataFrame) -> DataFrame:
    """word, support: words of toxic texts with a beginning that is much likelier there than in ordinary
    ones, and how strongly the labels support it."""
    lengths = F.sequence(F.lit(STEM_CHARS[0]), F.least(F.length("word"), F.lit(STEM_CHARS[1])))
    words = contexts.where(F.length("word") >= STEM_CHARS[0]).groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    stems = words.select("*", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"))
    counts = stems.groupBy("stem").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
    totals = counts.agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).first()
    ratio = F.col("toxic") / F.lit(totals["toxic"] or 1) * F.lit(totals["ordinary"] or 1) / (F.col("ordinary") + 0.5)
    strong = counts.where("toxic > 0").withColumn("ratio", ratio).where("ratio > 8").select("stem", (F.col("toxic") * F.log("ratio")).alias("support"))
    return stems.where("toxic > 0").join(strong.where(F.col("support") >= EVIDENCE), "stem").groupBy("word").agg(F.max("support").alias("support"))


def _dictionary(passages: list[str], size: int) -> bytes:
    """The content of a dictionary trained on ``passages``, or all of them where they fit into it."""
    samples = [f" {p} ".encode() for p in passages]
    if sum(map(len, samples)) <= size:
        return b"".join(samples)
    try:
        return zstandard.train_dictionary(size, samples, k=16, d=6).as_bytes()[256:]  # without the tables for entropy coding
    except zstandard.ZstdError:  # too few to train on
        return b"".join(samples)[-size:]


@dataclass
class Model:
    toxic: bytes
    ordinary: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.toxic):
            words = zstandard.ZstdCompressionDict(content + _MARK, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters(
                window_log=17, chain_log=12, hash_log=17, search_log=4, min_match=5, target_length=0, strategy=zstandard.STRATEGY_FAST,
                write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            )
            words.precompute_compress(compression_params=settings)
            out.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        x = np.c_[(features - self.mean) / self.spread, np.ones(len(features))]
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def features(text: str | None, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> list[float]:
    """Shares of windows whose gain passes each threshold, in favour of either dictionary."""
    words = _words(text)
    passed = [0] * 32
    short_o, short_t = ordinary.compress, toxic.compress
    for i in range(0, len(words), WINDOW_WORDS):
        window = _MARK + f" {' '.join(words[i : i + WINDOW_WORDS])} ".encode()
        passed[max(-15, min(15, len(short_o(window)) - len(short_t(window)))) + 15] += 1
    n = max(1, sum(passed))
    above = [sum(passed[15 + t :]) / n for t in _THRESHOLDS]
    below = [sum(passed[: 16 - t]) / n for t in (1, 3, 5)]
    return [*above, *below, sum((i - 15) * c for i, c in enumerate(passed)) / n, sum(passed[19:]) / (10 + n), 1 / (n + 1)]


def _calibrate(x: np.ndarray, y: np.ndarray, share: float, steps: int = 2000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression with classes weighted to the ``share`` of toxic texts in the whole table."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.c_[(x - mean) / spread, np.ones(len(x))]
    class_weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= 0.5 * (z.T @ (class_weight * (p - y)) / len(y) + 1e-4 * w)
    return mean, spread, w


def _measured(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = model.compressors()
        for batch in batches:
            found = [features(t.as_py(), *pair) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["doc_id", "features"])

    return run


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> Model:
    """Learn from at most ``per_class`` toxic and twice as many ordinary texts of ``docs`` (doc_id, text)
    with a label in ``labels`` (doc_id, toxic). Half of them make the dictionaries, half calibrate.
    Texts stay in Spark; the driver gets at most ``PASSAGES`` short passages, the telling words
    and a few numbers for each text.

    With no text of one class, every text gets the share of toxic labels as its score."""
    labels = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = bounded_sample(labels.where("toxic = 1"), "doc_id", per_class).union(bounded_sample(labels.where("toxic = 0"), "doc_id", 2 * per_class))
    turn = F.row_number().over(Window.partitionBy("toxic").orderBy("doc_id")) % 2  # over at most 3 x per_class ids
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("teaches", turn == 1)), "doc_id")
    sample = checkpoint(docs.sparkSession, sample, "toxicity")
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    teachers = sample.where("teaches")
    contexts = checkpoint(docs.sparkSession, _contexts(teachers), "toxicity")
    ordinary = _dictionary([r["passage"] for r in bounded_sample(_passages(teachers.where("toxic = 0")), "passage", PASSAGES).collect()], ORDINARY_BYTES)
    telling = _telling_words(contexts).orderBy(F.desc("support"), "word").limit(TOXIC_BYTES).collect()
    toxic = _dictionary([r["word"] for r in reversed(telling)], TOXIC_BYTES)
    model = Model(ordinary + toxic, ordinary + b"#" * len(toxic), np.zeros(1), np.ones(1), np.zeros(1))
    held = sample.where("NOT teaches").select("doc_id", "text").mapInArrow(_measured(model), "doc_id long, features array<double>")
    held = held.join(chosen, "doc_id").orderBy("toxic", "doc_id").select("features", "toxic").collect()
    x = np.array([r["features"] for r in held] or [features("", *model.compressors())])
    y = np.array([r["toxic"] for r in held] or [0])
    if y.min() == y.max():
        model.mean, model.spread = np.zeros(x.shape[1]), np.ones(x.shape[1])
        odds = min(max(share, 1e-6), 1 - 1e-6)
        model.weights = np.r_[np.zeros(x.shape[1]), math.log(odds / (1 - odds))]
    else:
        model.mean, model.spread, model.weights = _calibrate(x, y, share)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every row of ``docs`` (doc_id, text; other
    columns are ignored). NULL texts and texts without words score like a text without evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = model.compressors()
        for batch in batches:
            x = np.array([features(t.as_py(), *pair) for t in batch.column(1)]).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x) if len(x) else [], pa.float64())], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
