"""Passages of evaluation sets in training documents.

Every run of ten words of an evaluation item is a window. The hashes of all windows are broadcast; each task
slides over the words of its documents, looks the hashes up and compares the words themselves before a
window counts. Documents aren't shuffled. A benchmark with more than ``LARGEST`` characters is searched for in
several passes of bounded size, whose findings add up.

A word is a run of letters a-z, digits and characters outside ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hrforge.llm.wordhash import mix, slices, word_hashes
from hrforge.session import checkpoint

LARGEST = 16_000_000  # characters of evaluation items that are held in memory at a time
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BETWEEN = np.array([not _WORD.match(bytes([b]).lower()) for b in range(256)])
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))

_FOUND = "doc_id long, text string, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def _windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all runs of ``length`` words that lie within one row."""
    ends = np.repeat(first[1:], np.diff(first))
    total = np.concatenate(([np.uint64(0)], np.cumsum(hashes * np.cumprod(np.full(len(hashes), _BASE)))))
    places = np.flatnonzero(np.arange(len(hashes)) + length <= ends)
    return places, mix((total[places + length] - total[places]) * np.cumprod(np.full(len(hashes), _INVERSE))[places] + np.uint64(length))


def _index(items: pa.Table, words: int) -> dict:
    """All windows of the items in order of their hashes, with the words they stand for."""
    vocabulary: dict[bytes, int] = {}
    sequence, windows, before, row = [], [], 0, 0
    for start, offsets, data in slices(items["text"].combine_chunks()):
        hashes, first = word_hashes(offsets, data, _BETWEEN)
        sequence += [vocabulary.setdefault(w, len(vocabulary)) for a, b in zip(offsets[:-1], offsets[1:], strict=True) for w in _WORD.findall(data[a:b].tobytes().lower())]
        sizes = np.minimum(np.diff(first), words)
        for length in np.unique(sizes[sizes > 0]).tolist():
            places, found = _windows(hashes, first, length)
            row = np.searchsorted(first, places, "right") - 1
            own = sizes[row] == length
            windows.append((found[own], places[own] + before, np.full(own.sum(), length), row[own] + start))
        before += len(hashes)
    hashes, place, length, row = (np.concatenate([w[i] for w in windows]) if windows else np.empty(0, np.int64) for i in range(4))
    order = np.argsort(hashes)
    bits = max(10, (16 * len(hashes)).bit_length())
    maybe = np.zeros(1 << bits, bool)
    maybe[hashes.astype(np.uint64) >> np.uint64(64 - bits)] = True
    return {
        "hashes": hashes[order].astype(np.uint64), "place": place[order], "length": length[order], "row": row[order], "maybe": maybe, "bits": bits,
        "lengths": np.unique(length).tolist(), "vocabulary": vocabulary, "sequence": np.array(sequence, np.int64), "ids": items["item"].to_pylist(),
    }


def _candidates(index: dict, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the documents' words and windows of the index whose hashes agree there."""
    at, windows = [], []
    for length in index["lengths"]:
        places, found = _windows(hashes, first, length)
        near = index["maybe"][found >> np.uint64(64 - index["bits"])]
        places, found = places[near], found[near]
        low, high = (np.searchsorted(index["hashes"], found, side) for side in ("left", "right"))
        many = high - low
        at.append(np.repeat(places, many))
        windows.append(np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many))
    return (np.concatenate(at), np.concatenate(windows)) if at else (np.empty(0, np.int64), np.empty(0, np.int64))


def _hits(index: dict, text: bytes, at: np.ndarray, windows: np.ndarray, earlier: list[dict]) -> tuple[int, set, list]:
    """Number of words hit, items found and spans of characters, after the words themselves are compared."""
    words = list(_WORD.finditer(text.lower()))
    ids = np.array([index["vocabulary"].get(w.group(), -1) for w in words])
    length, place = index["length"][windows], index["place"][windows]
    same = np.ones(len(at), bool)
    for k in range(int(length.max(initial=0))):
        inside = np.flatnonzero(same & (k < length))
        same[inside] = ids[at[inside] + k] == index["sequence"][place[inside] + k]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, at[same], 1)
    np.add.at(edge, at[same] + length[same], -1)
    hit = np.cumsum(edge)[:-1] > 0
    characters = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    starts, ends = (characters[[w.span()[i] for w in words]] for i in (0, 1))
    for span in earlier:
        hit |= (starts >= span["start"]) & (ends <= span["end"])
    turns = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    spans = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(turns[::2], turns[1::2], strict=True)]
    return int(hit.sum()), {index["ids"][r] for r in np.unique(index["row"][windows[same]])} - {None}, spans


def _scan(broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast.value
        for batch in batches:
            n_words, n_hit, items, spans = [], batch["n_hit"].to_pylist(), batch["items"].to_pylist(), batch["spans"].to_pylist()
            for start, offsets, data in slices(batch["text"]):
                hashes, first = word_hashes(offsets, data, _BETWEEN)
                n_words += np.diff(first).tolist()
                at, windows = _candidates(index, hashes, first)
                row = np.searchsorted(first, at, "right") - 1
                for r in np.unique(row).tolist():
                    mine, i = row == r, start + r
                    n_hit[i], more, spans[i] = _hits(index, data[offsets[r] : offsets[r + 1]].tobytes(), at[mine] - first[r], windows[mine], spans[i])
                    items[i] = sorted(more.union(items[i]))
            new = {"n_words": n_words, "n_hit": n_hit, "items": items, "spans": spans}
            yield pa.RecordBatch.from_arrays([pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in batch.schema], schema=batch.schema)

    return run


def find(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """doc_id, text, n_words, n_hit (words inside any window), items (ids of the items found, as sorted
    strings) and spans (characters from the first to behind the last word of each passage) for every row of
    ``docs`` (doc_id, text). Other columns are ignored.

    ``benchmark`` holds item_id and text. An item of fewer than ``words`` words is one window; NULL texts and
    texts without words have none. Repeated item ids count as one item; passages of an item without an id
    are hit, but name no item. Repeated documents are searched each for itself.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text IS NOT NULL")
    parts = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // LARGEST
    none = lambda kind: F.array().cast(kind)
    found = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        none("array<string>").alias("items"), none("array<struct<start:int,end:int>>").alias("spans"),
    )
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        found = checkpoint(spark, found, "decontamination") if part else found
        found = found.mapInArrow(_scan(spark.sparkContext.broadcast(_index(chosen, words))), _FOUND)
    return found


@F.pandas_udf(StringType())
def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    kept = []
    for t, found in zip(text, spans, strict=True):
        edges = [0, *(x for s in found for x in (s["start"], s["end"])), None]
        kept.append(t if t is None else "".join(t[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
    return pd.Series(kept, dtype=object)


def without_passages(found: DataFrame) -> DataFrame:
    """doc_id and text of all documents of ``found`` (from ``find``), with the passages cut out."""
    return found.select("doc_id", F.when(F.col("n_hit") > 0, _cut("text", "spans")).otherwise(F.col("text")).alias("text"))


def without_documents(found: DataFrame, share: float = 0.0) -> DataFrame:
    """doc_id and text of the documents of ``found`` with at most ``share`` of their words in passages."""
    return found.where(F.col("n_hit") <= share * F.col("n_words")).select("doc_id", "text")
