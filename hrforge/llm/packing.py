"""Packing tokenized documents into fixed-length training sequences without changing their order.

Documents are taken in the order in which the table stores them, so no row moves between machines.
Within each part of the table, dynamic programming chooses where sequences end: a cut after a document
is free, one after a sentence costs little, one elsewhere more, and unfilled places cost one each. The
best earlier cut within reach of a sequence's length is the head of a monotone queue, which makes the
choice linear in the number of possible cuts.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from hrforge.llm.bpe_automaton import byte_symbols

SENTENCE_COST, INSIDE_COST = 2, 12  # in places of padding
BLOCK_TOKENS = 1 << 18  # documents are packed in runs of about so many tokens
CACHE_WORDS = 600_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUNS = re.compile(r" \s")


class Tokenizer(dict):
    """Maps a word, read with a space before it, to the bytes of its ids.

    Byte-level pieces never join a word with the space behind it, so texts can be encoded word by word;
    texts with runs of white space go through the encoder as a whole."""

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        values = {c: b for b, c in enumerate(byte_symbols())}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(values[c] for c in label): i for label, i in spec["model"]["vocab"].items() if label not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        ends = [False] * (max([*ranks.values(), *self.special.values()]) + 1)
        for piece, i in ranks.items():
            ends[i] = piece[-1:] in b".!?\n" and piece != b""
        self.ends_sentence = np.array(ends)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        out = self[word] = np.array(self.encoding.encode_ordinary(" " + word), "<u4").tobytes()
        return out

    def encode(self, text: str) -> bytes:
        if text[-1:].isspace() or "<|" in text or _RUNS.search(text):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        first, *rest = text.split(" ")
        return np.array(self.encoding.encode_ordinary(first), "<u4").tobytes() + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def tokenizer(spec: str) -> Tokenizer:
    return Tokenizer(spec)


def best_cuts(places: list[int], costs: list[int], length: int) -> list[int]:
    """Ends of the sequences that cost least in all. ``places`` are the possible cuts in rising order, at
    most ``length`` apart from each other and from 0; the last is the end of the tokens.

    The cost up to cut i is costs[i] + length - place[i] + min(cost of j + place[j]) over the cuts j
    that one sequence can reach back to."""
    queue = deque([(0, 0, -1)])  # cost + place, place, cut; costs rise from head to tail
    before = []
    for i, (place, cost) in enumerate(zip(places, costs, strict=True)):
        while queue[0][1] < place - length:
            queue.popleft()
        least, _, cut = queue[0]
        before.append(cut)
        total = least + length + cost  # cost up to here plus this place
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, place, i))
    ends, i = [], len(places) - 1
    while i >= 0:
        ends.append(places[i])
        i = before[i]
    return ends[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Places after documents and sentences, and further ones where these lie too far apart, with costs."""
    cost = np.where(ends_sentence[ids], SENTENCE_COST, -1)
    cost[doc_ends - 1] = 0
    places = np.flatnonzero(cost >= 0) + 1
    gaps = np.diff(places, prepend=0)
    far = np.flatnonzero(gaps > length // 32)
    if len(far):
        step = length // 64
        more = np.concatenate([np.arange(places[i] - gaps[i] + step, places[i], step) for i in far])
        cost[more - 1] = INSIDE_COST
        places = np.flatnonzero(cost >= 0) + 1
    return places.tolist(), cost[places - 1].tolist()


def _lengths(tokens: int, length: int) -> list[int]:
    """Lengths of the last sequences of a part: powers of two need no padding."""
    out = []
    while tokens:
        out.append(min(length, 1 << (tokens.bit_length() - 1)))
        tokens -= out[-1]
    return out


class _Packer:
    """Packs the documents of one part of the table; holds one run of them at a time."""

    def __init__(self, ends_sentence: np.ndarray, length: int, part: int):
        self.ends_sentence, self.length, self.sequence = ends_sentence, length, part << 40
        self.docs: list[tuple[int, int, bytes, int]] = []  # doc_id, ids before, ids, ids of the document
        self.held = 0

    def add(self, doc_id: int, ids: bytes) -> Iterator[pa.RecordBatch]:
        total = len(ids) // 4
        for at in range(0, total, BLOCK_TOKENS):
            part = ids[4 * at : 4 * (at + BLOCK_TOKENS)]
            self.docs.append((doc_id, at, part, total))
            self.held += len(part) // 4
            if self.held >= BLOCK_TOKENS:
                yield self.flush(False)

    def flush(self, last: bool) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(d[2] for d in self.docs), "<u4")
        doc_ends = np.cumsum([len(d[2]) // 4 for d in self.docs])
        ends = best_cuts(*possible_cuts(ids, doc_ends, self.ends_sentence, self.length), self.length)
        keep = ends.pop() if last else 0
        start = ends[-1] if ends else 0
        if last:
            for n in _lengths(keep - start, self.length):
                start += n
                ends.append(start)
        elif not ends[:-1]:
            ends = [min(self.length, ends[-1])]
        else:
            ends.pop()  # the last sequence goes on with the next documents
        rows, at, d, used = [], 0, 0, 0
        for end in ends:
            offset = 0
            while at < end:
                doc_id, before, own, total = self.docs[d]
                n = min(end - at, len(own) // 4 - used)
                piece = own[4 * used : 4 * (used + n)]
                rows.append((doc_id, before + used, n, zlib.crc32(piece), total, self.sequence, offset))
                at, offset, used = at + n, offset + n, used + n
                if used == len(own) // 4:
                    d, used = d + 1, 0
            self.sequence += 1
        rest = self.docs[d:]
        if rest and used:
            doc_id, before, own, total = rest[0]
            rest[0] = (doc_id, before + used, own[4 * used :], total)
        self.docs, self.held = rest, sum(len(r[2]) // 4 for r in rest)
        columns = list(zip(*rows, strict=True)) or [()] * len(_NAMES)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_NAMES)


_NAMES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack(spark: SparkSession, docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document in a sequence: doc_id, start (ids of the document before the
    piece), length, ids_crc32 (of the piece's ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset (place in the sequence).

    Every document of ``docs`` (doc_id, text; other columns are ignored) ends with ``end_id``, so NULL
    and empty texts take one place. Each id is in exactly one piece. Sequences hold at most ``length``
    ids; the last ones of each part of the table have powers of two as lengths and need no padding.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    final = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(spec.value)
        packer = _Packer(words.ends_sentence, length, TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                yield from packer.add(doc_id, words.encode(text.as_py() or "") + final)
        if packer.docs:
            yield packer.flush(True)

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{n} long" for n in _NAMES))
