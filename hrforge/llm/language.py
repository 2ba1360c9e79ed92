"""Language identification with error-correcting output codes.

Each language has a code word of bits. For every bit one binary classifier over hashed character
n-grams predicts its value; a text gets the language whose code word costs least under the logistic
losses of all bits, so single classifiers may err. A small lead over the second-best language flags the
text as ambiguous.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrforge.llm.tables import bounded_sample

UNKNOWN = "und"
FEATURES = 1 << 12
AMBIGUOUS = 0.6  # scores below it are flagged
CHUNK = 1 << 20  # characters whose n-grams are counted at a time


def _letters() -> np.ndarray:
    """Lower-case code point for each letter of the basic plane, 32 for all other characters."""
    table = np.full(1 << 16, 32, np.uint32)
    for c in range(1 << 16):
        if unicodedata.category(chr(c))[0] == "L":
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


_TABLE: list[np.ndarray] = []


def ngram_counts(text: str | None) -> tuple[np.ndarray, bool]:
    """Counts of the text's n-grams of one to three characters, hashed, and whether it has a letter."""
    if not _TABLE:
        _TABLE.append(_letters())
    table, counts, found = _TABLE[0], np.zeros(FEATURES), False
    text = text or ""
    for at in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[at : at + CHUNK].encode("utf-32-le", "surrogatepass"), "<u4")
        low = table[np.minimum(codes, 0xFFFF)]
        wide = codes > 0xFFFF
        if wide.any():
            low = np.where(wide & np.array([unicodedata.category(chr(c))[0] == "L" if c > 0xFFFF else False for c in codes]), codes, low)
        low = low[np.r_[True, (low[1:] != 32) | (low[:-1] != 32)]]  # one space between words
        found |= bool((low != 32).any())
        low = np.r_[np.uint32(32), low, np.uint32(32)]
        key = low.copy()
        for n in range(3):
            if n:
                key = key[:-1] * np.uint32(0x01000193) ^ low[n:]
            counts += np.bincount((key * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=FEATURES)
    return counts, found


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # FEATURES + 1 x bits
    scale: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        counts, found = ngram_counts(text)
        if not found or not self.languages:
            return UNKNOWN, 0.0
        margins = _normal(counts[None, :], self.scale)[0] @ self.weights
        loss = np.logaddexp(0, -self.codes * margins).sum(axis=1)
        likely = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        return self.languages[best], float(likely[best] / likely.sum())


def _normal(counts: np.ndarray, scale: np.ndarray) -> np.ndarray:
    share = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.c_[share * scale, np.ones(len(counts))]


def code_words(n: int, seed: int = 3) -> np.ndarray:
    """A code word for each of ``n`` languages: all splits of the languages in two while these are few,
    else random splits; every column tells some languages apart."""
    if n <= 5:
        columns = [[1 if (k >> i) & 1 or i == n - 1 else -1 for i in range(n)] for k in range(2 ** (n - 1) - 1)]
        return np.array(columns or [[1]]).T.astype(float)
    draw = np.random.default_rng(seed).integers(0, 2, (n, 12 * int(np.ceil(np.log2(n))))) * 2 - 1
    return draw[:, np.abs(draw.sum(axis=0)) < n].astype(float)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Roots of the n-gram shares of whole texts and of their openings, as short texts occur too."""
    for batch in batches:
        for doc_id, text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = [(part, counts) for part, (counts, letters) in enumerate(map(ngram_counts, (text, text[:60]))) if letters]
            shares = [np.sqrt(counts / counts.sum()).astype(np.float32).tobytes() for _, counts in found]
            columns = [pa.array([doc_id] * len(found), pa.int64()), pa.array([part for part, _ in found], pa.int32()), pa.array([lang] * len(found), pa.string()), pa.array(shares, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "lang", "shares"])


def train(docs: DataFrame, per_language: int = 300, steps: int = 150) -> Model:
    """Learn from at most ``per_language`` texts of each language in ``docs`` (doc_id, text, lang)."""
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    languages = sorted(r["lang"] for r in docs.select("lang").distinct().collect())
    chosen = None
    for lang in languages:
        some = bounded_sample(docs.where(F.col("lang") == lang).select("doc_id"), "doc_id", per_language)
        chosen = some if chosen is None else chosen.union(some)
    if chosen is None:
        return Model([], np.zeros((0, 1)), np.zeros((FEATURES + 1, 1)), np.ones(FEATURES))
    sample = docs.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", "text", "lang")
    rows = sample.mapInArrow(_shares, "doc_id long, part int, lang string, shares binary").orderBy("doc_id", "part").toArrow()  # bounded by per_language
    place = {lang: i for i, lang in enumerate(languages)}
    y = [place[lang] for lang in rows.column("lang").to_pylist()]
    x = np.ones((len(y), FEATURES + 1), np.float32)
    for i, shares in enumerate(rows.column("shares")):
        x[i, :-1] = np.frombuffer(shares.as_buffer(), np.float32)
    del rows
    codes = code_words(len(languages))
    scale = 1 / (x[:, :-1].std(axis=0) + 0.02) if len(x) else np.ones(FEATURES)
    x[:, :-1] *= scale.astype(np.float32)
    share = np.bincount(y, minlength=len(languages)).astype(float) if y else np.ones(len(languages))
    row_weight = (1 / np.maximum(share, 1))[y][:, None] / len(languages) if y else np.zeros((0, 1))
    target = codes[y] if y else np.zeros((0, codes.shape[1]))
    weights = np.zeros((FEATURES + 1, codes.shape[1]), np.float32)
    rate = 4.0 / max(1.0, float(np.einsum("ij,ij->", x, x)) / max(1, len(x)))
    for _ in range(steps if len(x) else 0):
        pull = -target / (1 + np.exp(np.clip(target * (x @ weights), -30, 30))) * row_weight
        pull = pull.astype(np.float32)
        weights -= np.float32(rate) * (x.T @ pull + np.float32(1e-5) * weights)
    return Model(languages, codes, weights, scale)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for every row of ``docs`` (doc_id, text; other
    columns are ignored). Texts that are NULL or have no letter get ``und`` and score 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(1)]
            langs, scores = [f[0] for f in found], [f[1] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array([s < AMBIGUOUS for s in scores], pa.bool_())],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")
