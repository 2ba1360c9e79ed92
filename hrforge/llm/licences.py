"""Licences of documents by lookup of canonical text digests.

A text is brought to a canonical form: no copyright lines, one case, equivalent spellings made one, no
punctuation and single spaces. Its digest is then joined with the digests of known licences. The same is
done for each line, which finds notices such as "Licensed under ..." inside longer documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.llm.licence_texts import LICENCES, NOTICES

# spellings that licence texts use for one another, as whole words
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non infringement": "noninfringement", "acknowledgement": "acknowledgment", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "merchantibility": "merchantability", "organisation": "organization", "http": "https",
    "favour": "favor", "v 2": "version 2", "v2": "version 2", "v 3": "version 3", "v3": "version 3", "per cent": "percent",
}
_COPYRIGHT = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright\b(?=[^\n]*(?:[0-9]{4}|\(c\)|©))|\(c\)|©|all rights reserved)[^\n]*$"


def canonical(text: Column) -> Column:
    """The canonical form of a text: words between single spaces; lines stay apart."""
    out = F.regexp_replace(text, _COPYRIGHT, "")
    out = F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}\n]+", " ")
    out = F.concat(F.lit(" "), F.replace(out, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for one, other in sorted(SPELLINGS.items(), key=lambda s: -len(s[0])):
        out = F.replace(out, F.lit(f" {one} "), F.lit(f" {other} "))
    return out


def _digest(canonical_text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(canonical_text, r"\s+", " ")), 256)


def known_digests(spark: SparkSession, more: DataFrame | None = None) -> DataFrame:
    """(digest, licence): the built-in licences and notices, and those of ``more`` (licence, text)."""
    known = spark.createDataFrame([*LICENCES.items(), *NOTICES], "licence string, text string")
    if more is not None:
        known = known.unionByName(more.select("licence", "text"))
    return known.select(_digest(canonical(F.col("text"))).alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def scan(spark: SparkSession, docs: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """doc_id, licence (of the entire text, else NULL) and notices (sorted distinct licences that whole
    lines name) for every row of ``docs`` (doc_id, text; other columns are ignored; doc_id unique).
    ``more`` (licence, text) adds known licences. NULL and empty texts have neither."""
    known = known_digests(spark, more)
    form = docs.select("doc_id", canonical(F.coalesce("text", F.lit(""))).alias("form"))
    lines = F.filter(F.transform(F.split("form", "\n"), lambda s: F.trim(F.replace(s, F.lit("  "), F.lit(" ")))), lambda s: s != "")
    parts = form.select("doc_id", lines.alias("lines")).select(
        "doc_id", F.explode(F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.sha2(F.array_join("lines", " "), 256).alias("digest"))), F.transform(F.array_distinct("lines"), lambda s: F.struct(F.lit(False).alias("whole"), F.sha2(s, 256).alias("digest"))))).alias("p")
    )
    found = parts.select("doc_id", "p.*").join(known, "digest")
    found = found.groupBy("doc_id").agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"), F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
