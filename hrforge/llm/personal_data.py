"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Spans that a kind's pattern and check accept always count. Looser patterns propose further spans, such as
a card number inside a longer run of digits. Three labellers vote on every span: its strict form, lists of
known endings, prefixes and ranges, and the words before it. Expectation-maximisation estimates from all
votes how reliable each labeller is, and so how likely each span is personal data; a logistic classifier
trained on those likelihoods decides on the proposed spans. Everything runs as Spark SQL expressions;
the estimates need only the number of spans per combination of votes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.session import checkpoint

KINDS = ("email", "ip", "card", "phone")
# A run that fails from its first character fails from all others; the look-behinds skip those, except
# right behind the last match (\G). Possessive repeats keep very long runs off the stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "card": r"(?<![0-9])(?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{13,19})(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9])",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_CUES = {
    "email": "mail|contact|write|address|reply",
    "ip": r"\bip\b|host|server|address|client|login",
    "card": "card|visa|credit|payment|paid|account",
    "phone": r"phone|tel\b|call|fax|mobile|contact",
}
_COUNTER_CUES = r"(?:version|order|invoice|isbn|serial|part|ref|no\.|#|\$)[^a-z]{0,6}$"
_KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at|nl|jp|br|in|us|ca|au)$",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^\+?(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
_STRICT = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9].*\.[A-Za-z]{2,10}$",
    "ip": r"^(?:[1-9][0-9]{0,2}|0)(?:\.(?:[1-9][0-9]{0,2}|0)){3}$",
    "card": r"^(?:[0-9]{15,16}|[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4})$",
    "phone": r"^\+[0-9]{1,3}[ .(-]",
}
VOTERS = ("form", "known", "context")
SPAN = "kind int, start int, end int, base boolean, form int, known int, context int"


def _digits(match: Column) -> Column:
    return F.translate(match, " ().+-", "")


def _passes_luhn(digits: Column) -> Column:
    """The check digit: every second digit from the right counts double, less 9 if over 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.ascii(c) * (1 + i % 2) - 48 * (1 + i % 2))
    return F.aggregate(F.transform(each, lambda d: F.when(d > 9, d - 9).otherwise(d)), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = _digits(match)
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _votes(kind: str, match: Column, before: Column) -> list[Column]:
    """1 for, -1 against, 0 for no opinion, by VOTERS."""
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    form, known = match.rlike(_STRICT[kind]), match.rlike(_KNOWN[kind])
    return [vote(form, ~form), vote(known, ~known), vote(before.rlike(_CUES[kind]), before.rlike(_COUNTER_CUES))]


def _spans(text: Column, kind: str, pattern: str, base: bool) -> Column:
    """The pattern's matches that pass the kind's check, with places in code points and votes."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # what lies between the matches gives their places, and the words before them
    pairs = F.zip_with(found, F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("skip"), F.lower(F.right(gap, F.lit(32))).alias("before")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,m:string,before:string>>").alias("out"))

    def place(acc: Column, p: Column) -> Column:
        start = acc["at"] + p["skip"]
        row = F.struct(start.alias("start"), p["m"].alias("m"), p["before"].alias("before"))
        return F.struct((start + F.length(p["m"])).alias("at"), F.when(_valid(kind, p["m"]), F.array_append(acc["out"], row)).otherwise(acc["out"]).alias("out"))

    placed = F.aggregate(F.filter(pairs, lambda p: p["m"].isNotNull()), empty, place, lambda acc: acc["out"])

    def span(p: Column) -> Column:
        values = [F.lit(KINDS.index(kind)), p["start"], p["start"] + F.length(p["m"]), F.lit(base), *_votes(kind, p["m"], p["before"])]
        names = ["kind", "start", "end", "base", *VOTERS]
        return F.struct(*[v.alias(n) for v, n in zip(values, names, strict=True)])

    return F.transform(placed, span)


def candidates(text: Column) -> tuple[Column, Column]:
    """Spans of the fixed patterns, and proposed ones; both by kind, then place."""
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(f"array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>")
    marks = {"email": text.contains("@"), "phone": text.contains("+")}
    sure = [F.when(marks.get(k, text.rlike("[0-9]")), _spans(text, k, PATTERNS[k], True)).otherwise(none) for k in KINDS]
    more = [F.when(text.rlike("[0-9]{4}"), _spans(text, k, p, False)).otherwise(none) for k, p in PROPOSALS.items()]
    return F.concat(*sure), F.concat(*more)


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation over combinations of votes: the probability that spans with each
    combination are personal data. votes: combinations x voters of -1, 0, 1; counts: spans of each."""
    likely = 1 / (1 + np.exp(-votes.sum(axis=1) - 0.5))
    for _ in range(rounds):
        logs = np.zeros((len(votes), 2))
        for y, weight in ((1, likely * counts), (0, (1 - likely) * counts)):
            logs[:, y] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for j in range(votes.shape[1]):
                # voters start as better than chance: two agreeing votes before any is seen
                seen = np.array([weight[votes[:, j] == v].sum() + (2 if v == 2 * y - 1 else 1) for v in (-1, 0, 1)])
                logs[:, y] += np.log(seen / seen.sum())[votes[:, j] + 1]
        likely = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -30, 30)))
    return likely


def train_classifier(votes: np.ndarray, counts: np.ndarray, steps: int = 1000) -> list[float]:
    """Logistic weights of the votes and a constant, fitted to the estimated likelihoods."""
    x, target = np.c_[votes, np.ones(len(votes))], reliabilities(votes, counts)
    share, w = counts / counts.sum(), np.zeros(votes.shape[1] + 1)
    for _ in range(steps):
        w -= x.T @ (share * (1 / (1 + np.exp(-x @ w)) - target)) + 1e-4 * w
    return w.tolist()


def find(spark: SparkSession, docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` (with a column text) and ``pii_spans``: for every row the array of
    its spans by kind (a place in KINDS) and start, with end (exclusive) and base (found by a fixed
    pattern). Places count code points. NULL and empty texts have no spans."""
    sure, more = candidates(F.col("text"))
    spans = docs.select(*keep, sure.alias("pii_sure"), more.alias("pii_more"))
    spans = checkpoint(spark, spans, "spans")
    seen = spans.select(F.explode(F.concat("pii_sure", "pii_more")).alias("s")).groupBy("s.kind", *[f"s.{v}" for v in VOTERS]).count()
    rows = seen.collect()  # at most 27 combinations of votes for each kind
    weights = [[0.0] * len(VOTERS) + [-1.0]] * len(KINDS)
    for k in {r["kind"] for r in rows}:
        own = sorted((*[r[v] for v in VOTERS], r["count"]) for r in rows if r["kind"] == k)
        weights[k] = train_classifier(np.array([o[:-1] for o in own]), np.array([float(o[-1]) for o in own]))
    table = F.array(*[F.array(*map(F.lit, w)) for w in weights])

    def accepted(s: Column) -> Column:
        w = F.get(table, s["kind"])
        return sum((F.get(w, F.lit(i)) * s[v] for i, v in enumerate(VOTERS)), F.get(w, F.lit(len(VOTERS)))) > 0

    apart = lambda s: ~F.exists("pii_sure", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    added = F.filter("pii_more", lambda s: accepted(s) & apart(s))
    short = F.transform(F.concat("pii_sure", added), lambda s: F.struct(*[s[n].alias(n) for n in ("kind", "start", "end", "base")]))
    return spans.select(*keep, F.sort_array(short).alias("pii_spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        grown = F.concat(acc["parts"], F.array(gap, F.get(names, s["kind"])))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], grown).otherwise(acc["parts"]).alias("parts"))

    whole = F.aggregate(by_start, first, step, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
