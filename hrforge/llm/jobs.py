"""The text and vector operators applied to the tables of a corpus folder.

Every job takes (spark, folder), reads ``<table>.parquet`` below the folder and returns one row for each
row of its table. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.llm import bpe_automaton, decontamination, language, licences, near_texts, near_vectors, packing, page_text, personal_data, toxicity, whitening
from hrforge.llm.tables import is_held_out, read

TOXIC = 0.3  # scores from here on count as toxic


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers in every document. The base
    columns hold what the fixed patterns find, ``spans`` also what the classifier adds."""
    found = personal_data.find(spark, read(spark, folder, "documents"), ["doc_id"])
    names = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("pii_spans", lambda s: s["base"])
    count = lambda k: F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long")
    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("pii_spans")).alias("spans"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read(spark, folder, "pages")
    return page_text.extract(pages, page_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = toxicity.train(docs.where(~is_held_out(F.col("doc_id"))), read(spark, folder, "labels"))
    held = is_held_out(F.col("doc_id")).alias("held_out")
    return toxicity.score(docs, model).select("doc_id", held, "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all vectors with a cosine of at least 0.9."""
    return near_vectors.near_duplicates(spark, read(spark, folder, "embeddings"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document and digests of its token ids and of the decoded text."""
    coded = bpe_automaton.encode_and_decode(spark, read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def link_near_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share four fifths of their shingles of four words."""
    return near_texts.near_duplicates(spark, read(spark, folder, "documents"), words=4)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2048 tokens."""
    return packing.pack(spark, read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document that is a licence text, and the licence notices in all documents."""
    return licences.scan(spark, read(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = language.train(docs.where(~is_held_out(F.col("doc_id"))))
    return language.identify(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every vector on the sixteen leading components, scaled to variance 1, with the share of
    the variance that each component explains. Entries count in steps of 1/64."""
    return whitening.whiten(spark, read(spark, folder, "embeddings"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the evaluation items, and a digest of those items."""
    found = decontamination.find(spark, read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, (F.col("n_hit") > 0).alias("contaminated"))
