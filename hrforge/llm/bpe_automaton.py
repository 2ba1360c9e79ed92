"""Byte-pair encoding and decoding by an automaton compiled from a tokenizer's merge list.

The automaton reads tokens. It starts as one state with a loop for every base symbol. Each merge
(left, right), taken in order of priority, adds a gadget: an arc for the joined token wherever left then
right could be read, and a state behind ``left`` from which ``right`` can no longer be read. What
remains at the end are exactly the token sequences that the merges can produce, so every word has one
path. The state behind a token depends on that token alone; the table has a row for each token, and a
cell is filled when it is first needed, as the full table would hold billions of cells.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

CACHE_WORDS = 300_000  # distinct words a worker remembers; beyond that it starts afresh
TABLE_CELLS = 1_000_000
BATCH_ROWS = 256
_CONTROLS = re.compile("[\x1c-\x1f]")  # Python takes these for white space, tokenizers don't
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")


@lru_cache(maxsize=1)
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others follow in order from code point 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    other = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(other)) for b in range(256)]


class Automaton(dict):
    """Maps a word without white space to the bytes of its ids (little-endian, 32 bits each)."""

    def __init__(self, spec: str):
        super().__init__()
        spec = json.loads(spec)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        ids = model["vocab"] | self.special
        self.labels = [""] * (max(ids.values()) + 1)
        for label, i in ids.items():
            self.labels[i] = label
        self._compile(model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]])
        self.symbols = byte_symbols()

    def _compile(self, vocab: dict[str, int], merges: list[list[str]]) -> None:
        n = len(self.labels)
        self.born, self.left, self.right = [-1] * n, [0] * n, [0] * n
        self.cut: dict[tuple[int, int], int] = {}
        joined = set()
        for rank, (a, b) in enumerate(merges):
            left, right, token = vocab[a], vocab[b], vocab[a + b]
            self.cut[left, right] = rank
            self.born[token], self.left[token], self.right[token] = rank, left, right
            joined.add(a + b)
        self.table: dict[tuple[int, int], bool] = {}
        # arcs are entered symbol by symbol through a prefix tree of their labels; "" holds the arc
        self.arcs: dict = {}
        for label, i in vocab.items():
            if label not in joined and len(label.removesuffix(self.end) if self.end else label) > 1:
                continue  # no merge makes it
            node = self.arcs
            for symbol in self._symbols(label):
                node = node.setdefault(symbol, {})
            node[""] = i

    def _symbols(self, label: str) -> list[str]:
        if self.end and label.endswith(self.end) and label != self.end:
            body = label[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(label)

    def _open(self, state: int, token: int) -> bool:
        """Whether the gadgets have left an arc for ``token`` in the state behind ``state``.

        Later merges are taken apart first, down to the gadget that could have cut the arc; of two
        equal merges the left one was applied first."""
        a, b, until = state, token, len(self.cut)
        while True:
            if self.cut.get((a, b), until) < until:
                return False
            if self.born[a] > self.born[b]:
                until, a = self.born[a], self.right[a]
            elif self.born[b] >= 0:
                until, b = self.born[b] + 1, self.left[b]
            else:
                return True

    def tokens(self, piece: str) -> list[int]:
        """Ids of one pre-split word: the automaton's only path over its symbols."""
        symbols = [self.symbols[b] for b in piece.encode()]
        symbols[-1] += self.end
        reached: list[tuple[int, int] | None] = [None] * (len(symbols) + 1)
        table = self.table
        for start in range(len(symbols)):
            state = reached[start]
            node, at = self.arcs, start
            while at < len(symbols) and (node := node.get(symbols[at])):
                at += 1
                token = node.get("")
                if token is None or reached[at]:
                    continue
                if state:
                    key = (state[0], token)
                    fits = table.get(key)
                    if fits is None:
                        if len(table) >= TABLE_CELLS:
                            table.clear()
                        fits = table[key] = self._open(*key)
                    if not fits:
                        continue
                reached[at] = (token, start)
        out, at = [], len(symbols)
        while at:
            token, at = reached[at]
            out.append(token)
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        ids = [i for piece in self.split.findall(word) for i in self.tokens(piece)]
        out = self[word] = np.array(ids, "<i4").tobytes()
        return out

    def _encode(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # no final sigma
        words = _SPACES.split(text) if _CONTROLS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if "<" not in text or not self.specials or not self.specials.search(text):
            return np.frombuffer(self._encode(text), "<i4")
        parts = self.specials.split(text)
        return np.frombuffer(b"".join(np.array([self.special[p]], "<i4").tobytes() if i % 2 else self._encode(p) for i, p in enumerate(parts)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def compiled(spec: str) -> Automaton:
    return Automaton(spec)


def encode_and_decode(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, ids (array of int) and decoded (the text that these ids stand for) of every row of
    ``docs`` (doc_id, text; other columns are ignored).

    ``tokenizer_file`` is a tokenizer in JSON form with lower-casing, a split pattern and a merge list.
    NULL and empty texts have no ids and an empty decoded text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # one vocabulary, a few MB whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = compiled(spec.value)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(at, BATCH_ROWS)
                ids = [automaton.encode(t) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(automaton.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
