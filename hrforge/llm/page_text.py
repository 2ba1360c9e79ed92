"""Main text of web pages, by a recurrent labeller of text blocks.

A bidirectional LSTM reads a page's blocks in order. Each block enters as hashed vectors of the names on
its element path and of its words, so the label of a block depends on the whole page. The network is
small, written in numpy, and trained on a bounded sample of the pages themselves: pages that mark their
article with semantic elements teach it, also rearranged into layouts that name the same parts by
class words instead.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrforge.llm.page_blocks import blocks
from hrforge.llm.tables import bounded_sample

PATH, WORDS, HIDDEN = 96, 24, 12
WIDTH = PATH + WORDS + 2
BATCH_BLOCKS = 8192
_NAME = re.compile(r"[a-z0-9]+")
SETTLED = 0.01  # distance of a block's probability from its label
_ARTICLE = {"article", "main"}
_AROUND = {"nav", "footer", "header", "aside", "form", "head", "menu", "dialog", "ad", "ads", "advert", "comments", "comment", "cookie", "sidebar"}
# class words by which sites without semantic elements name the parts of a page
_CONTENT_NAMES = ["content", "post", "entry content", "story body", "article body", "main text", "post content", "page content"]
_OTHER_NAMES = [
    "menu", "navbar", "breadcrumb", "header", "top bar", "footer", "copyright", "sidebar", "widget", "related posts", "cookie notice", "banner", "popup",
    "advert", "ad", "sponsored", "promo", "newsletter form", "login form", "search form", "comments", "comment", "replies", "share social",
]

Block = tuple[tuple[str, ...], str]
_SEEN: dict[str, int] = {}


def _slot(name: str) -> int:
    slot = _SEEN.get(name)
    if slot is None:
        if len(_SEEN) > 100_000:
            _SEEN.clear()
        slot = _SEEN[name] = zlib.crc32(name.encode("utf-8", "replace"))
    return slot


def vectors(page: list[Block]) -> np.ndarray:
    """One row per block: names on its path, words, length and place in the page."""
    x = np.zeros((len(page), WIDTH), np.float32)
    for i, (path, text) in enumerate(page):
        for depth_name in path:
            for name in _NAME.findall(depth_name):
                x[i, _slot(name) % PATH] = 1
        words = text.split(" ")
        count = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % WORDS for w in words], minlength=WORDS)
        x[i, PATH : PATH + WORDS] = np.minimum(np.sqrt(count / len(words)), 0.5)
        x[i, -2] = np.log1p(min(len(words), 200)) / 5
        x[i, -1] = i / len(page)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Layer:
    """One direction: gates read the block, the state before it and a constant."""

    w: np.ndarray  # WIDTH + HIDDEN + 1 x 4 HIDDEN

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        """x: steps x pages x WIDTH. Steps that ``mask`` switches off leave the state as it is."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        into = x @ self.w[:WIDTH] + self.w[-1]
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            gates = into[t] + h @ self.w[WIDTH:-1]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            if keep is not None:
                keep.append((h, c, i, f, o, g, new))
            c = np.where(m, new, c)
            h = np.where(m, o * np.tanh(new), h)
            out[t] = h
        return out

    def backward(self, x: np.ndarray, mask: np.ndarray, kept: list, d_out: np.ndarray) -> np.ndarray:
        grad = np.zeros_like(self.w)
        dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, new = kept[t]
            m = mask[t][:, None]
            dh = dh + d_out[t]
            tanh = np.tanh(new)
            d_new = np.where(m, dc + dh * o * (1 - tanh * tanh), 0)
            d_gates = np.hstack([d_new * g * i * (1 - i), d_new * c * f * (1 - f), np.where(m, dh * tanh, 0) * o * (1 - o), d_new * i * (1 - g * g)])
            grad[:WIDTH] += x[t].T @ d_gates
            grad[WIDTH:-1] += h.T @ d_gates
            grad[-1] += d_gates.sum(axis=0)
            dc = np.where(m, d_new * f, dc)
            dh = np.where(m, 0, dh) + d_gates @ self.w[WIDTH:-1].T
        return grad


@dataclass
class Labeller:
    ahead: Layer
    back: Layer
    out: np.ndarray  # 2 HIDDEN + WIDTH + 1

    @classmethod
    def fresh(cls, seed: int = 5) -> Labeller:
        rng = np.random.default_rng(seed)
        layer = lambda: Layer((rng.normal(size=(WIDTH + HIDDEN + 1, 4 * HIDDEN)) * 0.15).astype(np.float32))
        return cls(layer(), layer(), np.zeros(2 * HIDDEN + WIDTH + 1, np.float32))

    def _top(self, x: np.ndarray, mask: np.ndarray, kept: tuple[list, list] | None = None) -> np.ndarray:
        a = self.ahead.forward(x, mask, kept and kept[0])
        b = self.back.forward(x[::-1], mask[::-1], kept and kept[1])[::-1]
        return np.concatenate([a, b, x, np.ones((*x.shape[:2], 1), np.float32)], axis=2)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, whether each of its blocks is main text."""
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        out, at = [np.empty(0, bool)] * len(pages), 0
        while at < len(order):
            end = at + 1
            while end < len(order) and (end + 1 - at) * len(pages[order[end]]) <= BATCH_BLOCKS:
                end += 1
            x, mask = _stack([pages[i] for i in order[at:end]])
            if len(x):
                p = self._top(x, mask) @ self.out
                for k, i in enumerate(order[at:end]):
                    out[i] = p[: len(pages[i]), k] > 0
            at = end
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 14, batch: int = 32, seed: int = 9) -> Labeller:
        """Adam on the logistic loss of all blocks, until a round is wrong by less than SETTLED on average."""
        weights = [self.ahead.w, self.back.w, self.out]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        rng = np.random.default_rng(seed)
        for _ in range(rounds):
            order, wrong = rng.permutation(len(pages)), []
            for at in range(0, len(order), batch):
                some = [pages[i] for i in order[at : at + batch]]
                x, mask = _stack([p for p, _ in some])
                y, _ = _stack([labels[:, None] for _, labels in some])
                kept: tuple[list, list] = ([], [])
                top = self._top(x, mask, kept)
                error = np.where(mask, _sigmoid(top @ self.out) - y[..., 0], 0).astype(np.float32) / mask.sum()
                wrong.append(np.abs(error).sum())
                d = error[..., None] * self.out
                grads = [
                    self.ahead.backward(x, mask, kept[0], d[..., :HIDDEN]),
                    self.back.backward(x[::-1], mask[::-1], kept[1], d[::-1, :, HIDDEN : 2 * HIDDEN]),
                    np.einsum("tp,tpk->k", error, top),
                ]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            if np.mean(wrong) < SETTLED:
                break
        return self


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, filled up to the longest: steps x pages x width, and which cells are blocks."""
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for i, p in enumerate(pages):
        x[: len(p), i] = p
        mask[: len(p), i] = True
    return x, mask


def taught(page: list[Block]) -> np.ndarray | None:
    """Labels from semantic elements: main text is inside an article and not in a part around it."""
    paths = [[set(_NAME.findall(n)) for n in path] for path, _ in page]
    inside = np.array([any(n & _ARTICLE for n in p) and not any(n & _AROUND for n in p) for p in paths], np.float32)
    return inside if 0 < inside.sum() < len(inside) else None


def rearranged(page: list[Block], labels: np.ndarray, others: list[str], rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The page's parts in a layout that names them by class words, with further parts around and
    inside the article filled from ``others``."""
    content = str(rng.choice(_CONTENT_NAMES))
    semantic = bool(rng.random() < 0.5)
    shell = ("html", "body", f"article {content}" if semantic else f"div {content}")
    own = lambda tag: str(rng.choice(["h1", "h2", "h3"] if tag[0] == "h" else ["p", "p", "p", "li", "blockquote", "div"]))
    middle = [((*shell, own(path[-1])), text, 1.0) for (path, text), y in zip(page, labels, strict=True) if y]

    def part(base: tuple[str, ...]) -> list[tuple[tuple[str, ...], str, float]]:
        name = f"{rng.choice(['div', 'section', 'ul', 'aside', 'form', 'nav'])} {rng.choice(_OTHER_NAMES)}"
        inner = str(rng.choice(["p", "li", "div", "h3"]))
        return [((*base, name, inner), others[rng.integers(len(others))], 0.0) for _ in range(rng.integers(1, 6))]

    for _ in range(rng.integers(0, 3)):
        at = int(rng.integers(0, len(middle) + 1))
        middle[at:at] = part(shell)
    before = [b for _ in range(rng.integers(1, 4)) for b in part(shell[:2])]
    after = [b for _ in range(rng.integers(1, 4)) for b in part(shell[:2])]
    rows = [*before, *middle, *after]
    return [(p, t) for p, t, _ in rows], np.array([y for _, _, y in rows], np.float32)


def _fitted(rows: list[str], longest: int) -> Labeller:
    half = longest // 2
    short = lambda x: x if len(x) <= longest else [*x[:half], *x[-half:]] if isinstance(x, list) else np.r_[x[:half], x[-half:]]
    parsed = [(short(p), short(y)) for html in rows if (y := taught(p := blocks(html))) is not None]
    rng = np.random.default_rng(11)
    others = [t for p, _ in parsed for _, t in p] or [""]
    parsed += [rearranged(p, y, others, rng) for p, y in parsed]
    return Labeller.fresh().fit([(vectors(p), y) for p, y in parsed]) if parsed else Labeller.fresh()


def train(pages: DataFrame, sample: int = 160, longest: int = 40) -> Labeller:
    """Train on at most ``sample`` of the ``pages`` (page_id, html) with an article or main element and a
    rearranged copy of each; of pages with more than ``longest`` blocks the first and last ones teach. The sample
    is fitted in one Spark task, whose numpy uses no more threads than the task has cores."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[^a-z]")).select("page_id", "html")
    chosen = bounded_sample(marked.select("page_id").distinct(), "page_id", sample)
    rows = marked.join(chosen.hint("broadcast"), "page_id").orderBy("page_id", "html").limit(sample)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        html = [h for batch in batches for h in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_fitted(html, longest))])], names=["labeller"])

    fitted = rows.coalesce(1).mapInArrow(fit, "labeller binary").first()  # None without any row
    return pickle.loads(fitted["labeller"]) if fitted else Labeller.fresh()


def extract(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html; other columns are ignored):
    the blocks labelled as main text, one per line. NULL and empty pages have an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                parsed = [blocks(h.as_py()) for h in batch.column(2)]
                main = labeller.label([vectors(p) for p in parsed])
                texts = ["\n".join(t for (_, t), keep in zip(p, m, strict=True) if keep) for p, m in zip(parsed, main, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
