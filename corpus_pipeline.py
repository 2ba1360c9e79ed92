"""Prepares a document corpus for language-model training.

The stages drop toxic documents and documents without any language, keep one document of each group of
near copies, redact personal data and pack the rest into training sequences. Each stage gets what the one
before kept, written as Parquet; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.llm import language, near_texts, packing, personal_data, toxicity
from hrforge.llm.jobs import TOXIC
from hrforge.llm.tables import is_held_out, read
from hrforge.session import checkpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that score as toxic, by a model learnt from the labels of the others' rows."""
    model = toxicity.train(docs.where(~is_held_out(F.col("doc_id"))), read(spark, folder, "labels"))
    rejected = toxicity.score(docs, model).where(F.col("score") >= TOXIC).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_without_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents without any letter and fills in the language where it is missing."""
    model = language.train(docs.where(~is_held_out(F.col("doc_id"))))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN).select("doc_id", "lang_pred")
    columns = [F.coalesce("lang", "lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns]
    return docs.join(found, "doc_id").select(columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies."""
    copies = near_texts.near_duplicates(spark, docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces e-mail and IP addresses, card and phone numbers by their kind."""
    text = personal_data.redacted(F.col("text"), F.col("pii_spans"))
    found = personal_data.find(spark, docs, docs.columns).withColumn("text", text)
    return found.select([F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all remaining tokens in training sequences."""
    return packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``; returns what the last one returns."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpoint(spark, stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
