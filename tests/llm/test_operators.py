"""The text and vector operators against plain computations, on small invented rows."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hrforge.llm import bpe_automaton, fingerprints, language, licences, near_texts, near_vectors, packing, page_text, personal_data, toxicity
from hrforge.llm.licence_texts import LICENCES
from hrforge.llm.page_blocks import blocks

SCHEMA = "doc_id long, text string, hashes string"  # the last column clashes with names used inside
WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "ta", "ne") for b in ("lo", "sa", "di", "ven", "pur", "ga")]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [None, "", " \n\t", "one", "Ünï 😀 <|endoftext|>  x", "a" * 5000, "same text here now", "same text here now"]


@pytest.mark.parametrize("large", [1000, 3])
def test_near_texts_equal_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(near_texts, "LARGE", large)
    base = prose(1, 120).split()
    copies = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 120, 2)]
    # each text of the chain is near the next one only
    chain = [" ".join([*prose(99, i).split(), *base[i:]]) for i in range(0, 120, 9)]
    texts = [*ODD, " ".join(base), *copies, *chain, *(prose(s, 60) for s in range(2, 20))]

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    out = {r["doc_id"]: r for r in near_texts.near_duplicates(spark, docs(spark, texts), words=4).collect()}
    assert [out[i]["component_id"] for i in range(len(texts))] == group
    assert [out[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    assert near_texts.near_duplicates(spark, docs(spark, texts).where("false")).count() == 0


def test_near_texts_finds_pairs_among_many_variants(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "LARGE", 3)
    # variants of one template, too far from each other; each has one near text
    base, texts = prose(5, 200).split(), []
    for i in range(60):
        own = [*base[:80], *(f"{w}{i}" for w in base[80:114]), *base[114:]]
        texts += [" ".join(own), " ".join(f"{w}x" if k in (10, 40, 130, 160, 190) else w for k, w in enumerate(own))]
    sets = [{tuple(w[k : k + 4]) for k in range(len(w) - 3)} for w in map(str.split, texts)]
    near = [min(j for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b)) for a in sets]
    assert near == [i // 2 * 2 for i in range(120)]
    out = {r["doc_id"]: r["component_id"] for r in near_texts.near_duplicates(spark, docs(spark, texts), words=4).collect()}
    assert [out[i] for i in range(120)] == near


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=(20, 16))
    vectors = [(c + rng.normal(size=16) * 0.15).tolist() for c in centre for _ in range(8)]
    vectors += [vectors[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = np.array(vectors[:-4])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [*((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist(), 0, 0, 0, 0]
    out = {r["vec_id"]: r["n_links"] for r in near_vectors.near_duplicates(spark, frame).collect()}
    assert [out[i] for i in range(len(vectors))] == links


@pytest.mark.parametrize("tile", [1500, 5])
def test_near_vector_components_of_chains(spark, monkeypatch, tile):
    monkeypatch.setattr(near_vectors, "TILE", tile)
    # two arcs; each vector is near its neighbours only, and in two dimensions all vectors share all filters
    angles = np.random.default_rng(3).permutation([start + 0.3 * k for start in (0, 3.1) for k in range(9)])
    unit = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    group = np.arange(len(unit))
    for _ in unit:
        group = np.where(unit @ unit.T >= 0.9, group, len(unit)).min(axis=1)
    frame = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")
    out = {r["vec_id"]: (r["component_id"], r["kept"]) for r in near_vectors.near_duplicates(spark, frame).collect()}
    assert [out[i] for i in range(len(unit))] == [(g, g == i) for i, g in enumerate(group.tolist())]


@pytest.fixture(scope="module")
def tokenizer_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.environ["TOKENIZER_DIR"]


def test_automaton_equals_tokenizer(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/word_bpe_49k.json"
    known = Tokenizer.from_file(path)
    texts = [*ODD, "It's THE Straße, ΣΑΣ; 1234 aaaaaaa"]
    for r in bpe_automaton.encode_and_decode(spark, docs(spark, texts), path).collect():
        ids = known.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["ids"], r["decoded"]) == (ids, known.decode(ids, skip_special_tokens=False))


def test_packing_places_every_token_once(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    known = Tokenizer.from_file(path)
    texts = [*ODD, *(prose(s, 700) for s in range(6))]
    out = packing.pack(spark, docs(spark, texts), path, length=512).toPandas()
    for i, pieces in out.groupby("doc_id"):
        ids = np.array([*known.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in pieces.sort_values("start").itertuples():
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(ids[at : at + p.length].tobytes()), len(ids))
            at += p.length
        assert at == len(ids)
    assert set(out["doc_id"]) == set(range(len(texts)))
    assert out.groupby("sequence_id")["length"].sum().max() <= 512


def test_fingerprints_equal_brute_force(spark):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    texts = [*ODD, prose(1, 90), prose(1, 60), prose(2, 90)]
    prints = fingerprints.with_fingerprint(docs(spark, texts), "text", "print").select("doc_id", "print")
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    a, b = F.col("a.print"), F.col("b.print")
    found = pairs.select("a.doc_id", "b.doc_id", fingerprints.resemblance(a, b), fingerprints.containment(a, b), F.size(fingerprints.merge(a, b))).collect()
    assert len(found) == len(texts) * (len(texts) + 1) // 2
    for i, j, alike, inside, size in found:  # sets below the size of a fingerprint are exact
        x, y = shingles(texts[i]), shingles(texts[j])
        if len(x | y) < fingerprints.SIZE:
            assert size == len(x | y) and alike == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0)
            assert inside == pytest.approx(len(x & y) / len(x) if x else 1.0)


def test_personal_data_spans_and_redaction(spark):
    # invented addresses and numbers
    text = "😀 Mail a.b@x.example.com, host 10.2.3.4, not 1.2.3.999; card 4111 1111 1111 1111; call +1 (555) 010-2345."
    frame = docs(spark, [text, None, "", "nothing 1234"])
    found = personal_data.find(spark, frame, ["doc_id", "text"])
    spans = {r["doc_id"]: [(personal_data.KINDS[s["kind"]], (r["text"] or "")[s["start"] : s["end"]]) for s in r["pii_spans"] if s["base"]] for r in found.collect()}
    assert spans == {0: [("email", "a.b@x.example.com"), ("ip", "10.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2345")], 1: [], 2: [], 3: []}
    clean = {r[0]: r[1] for r in found.select("doc_id", personal_data.redacted(F.col("text"), F.col("pii_spans"))).collect()}
    assert clean == {0: "😀 Mail [EMAIL], host [IP], not 1.2.3.999; card [CARD]; call [PHONE].", 1: None, 2: "", 3: "nothing 1234"}


def test_languages_on_held_out_texts(spark):
    # two invented languages with different syllables
    rows = [(i, prose(i, 30) if i % 2 else prose(i, 30).translate(str.maketrans("abdkm", "ozxqw")), "aa" if i % 2 else "bb") for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame.where("doc_id < 80"), steps=60)
    out = language.identify(frame.where("doc_id >= 80"), model).join(frame, "doc_id")
    assert out.where("lang = lang_pred").count() == 40
    assert {r["lang_pred"] for r in language.identify(docs(spark, [None, "", "12 !?"]), model).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    # invented prose; an invented insult marks the toxic half
    rows = [(i, prose(i, 80) if i % 2 else " ".join(f"{w} grobnik" if k % 9 == 0 else w for k, w in enumerate(prose(i, 80).split())), 1 - i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text").where("doc_id < 300"), frame.select("doc_id", "toxic"))
    out = toxicity.score(frame.where("doc_id >= 300"), model).join(frame, "doc_id")
    assert out.where("(score >= 0.3) = (toxic = 1)").count() >= 95
    assert toxicity.score(docs(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)


def test_toxicity_learns_inflected_insults_of_several_languages(spark):
    # invented prose; invented insults whose endings vary mark the toxic half, a fifth of it in a second language
    def text(i):
        words = prose(i, 80).split()
        stem = "vrulk" if i % 10 else "zhömp"
        return " ".join(f"{w} {stem}{words[k - 1]}" if i % 2 == 0 and k % 9 == 0 else w for k, w in enumerate(words))

    frame = spark.createDataFrame([(i, text(i), 1 - i % 2) for i in range(600)] + [(600, None, 1), (601, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text").where("doc_id < 450 OR doc_id >= 600"), frame.select("doc_id", "toxic"))
    out = toxicity.score(frame.where("doc_id BETWEEN 450 AND 599"), model).join(frame, "doc_id")
    found = {r["second"]: r["share"] for r in out.where("toxic = 1").groupBy((F.col("doc_id") % 10 == 0).alias("second")).agg(F.avg((F.col("score") >= 0.3).cast("int")).alias("share")).collect()}
    assert min(found.values()) >= 0.9 and len(found) == 2
    assert out.where("toxic = 0 AND score >= 0.3").count() <= 4


def test_toxicity_without_labels(spark):
    model = toxicity.train(docs(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs(spark, ODD), model).where("score < 0.3").count() == len(ODD)


def test_licences(spark):
    mit = "Copyright (c) 2020 Ann Lee\n\n" + LICENCES["MIT"].upper().replace(",", " ,")
    rows = {r["doc_id"]: r for r in licences.scan(spark, docs(spark, [mit, "Some text.\nReleased under the MIT Licence.\nMore.", None, "MIT"])).collect()}
    assert [(rows[i]["licence"], rows[i]["notices"]) for i in range(4)] == [("MIT", []), (None, ["MIT"]), (None, []), (None, [])]


def test_pages_keep_the_article_only(spark):
    def page(i):
        body = "".join(f"<p>{prose(10 * i + k, 20)}</p>" for k in range(4))
        return f"<html><nav><ul><li>home</li><li>news</li></ul></nav><article><h1>T {i}</h1>{body}</article><footer>&copy; {i}</footer></html>"

    pages = spark.createDataFrame([(i, "u", page(i)) for i in range(60)] + [(60, None, None)], "page_id long, url string, html string")
    out = {r["page_id"]: r["text"] for r in page_text.extract(pages, page_text.train(pages)).collect()}
    assert out == {i: "\n".join(t for p, t in blocks(page(i)) if "article" in p) for i in range(60)} | {60: ""}
