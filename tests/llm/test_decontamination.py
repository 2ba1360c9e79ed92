"""The search for evaluation passages against a word by word comparison."""

import random
import re

import pytest

from hrforge.llm import decontamination


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(texts, items):
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            w = words(passage)
            size = min(10, len(w))
            for i in range(len(w) - size + 1 if w else 0):
                for k in range(len(own) - size + 1):
                    if own[k : k + size] == w[i : i + size]:
                        hit.update(range(k, k + size))
                        found |= {str(item)} - {"None"}
        yield len(own), len(hit), sorted(found)


@pytest.mark.parametrize("largest", [16_000_000, 300])
def test_passages_equal_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(decontamination, "LARGEST", largest)
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["Été", "ab", "cd", "x9", "die", "É"]) for _ in range(n))
    items = [(10, prose(14)), (9, prose(30)), (9, prose(12)), (3, "Unique short-item, HERE"), (4, None), (5, " .. "), (None, "nameless item"), (7, prose(10))]
    items.append((8, items[0][1]))
    whole = items[1][1]
    texts = [None, "", "?!", whole, f"{prose(40)}. {whole.upper()}!", whole.replace(" ", "\n-"), " ".join(whole.split()[3:12]), " ".join(whole.split()[3:13]),
             "a unique SHORT item here, a nameless item", f"😀 {items[0][1]} {whole} z", *(prose(400) for _ in range(5)), whole, "unique short item-hére"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    found = decontamination.find(spark, docs, spark.createDataFrame(items, "item_id long, text string")).cache()
    out = {r["doc_id"]: r for r in found.collect()}
    assert [(out[i]["n_words"], out[i]["n_hit"], out[i]["items"]) for i in range(len(texts))] == list(expected(texts, items))
    assert [texts[8][s["start"] : s["end"]] for s in out[8]["spans"]] == ["unique SHORT item here", "nameless item"]
    cut = {r[0]: r[1] for r in decontamination.without_passages(found).collect()}
    assert (cut[0], cut[2], cut[3], cut[8], cut[9]) == (None, "?!", "", "a , a ", "😀  z")
    assert {r[0] for r in decontamination.without_documents(found).collect()} == {i for i, r in out.items() if not r["n_hit"]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert decontamination.find(spark, docs.where("false"), items).count() == 0
    assert [r["n_hit"] for r in decontamination.find(spark, docs, items.where("false")).collect()] == [0]
