"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is the sorted array of the ``SIZE`` smallest distinct hashes. Fingerprints of parts merge
into that of the whole, and two of them estimate how alike the shingle sets are, how much of one lies
in the other, and how many distinct shingles a text has. Sets of at most SIZE shingles are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE, WORDS = 128, 5


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds column ``name`` with the fingerprint of column ``text``. A text with fewer than WORDS words is
    one shingle; NULL texts and texts without words have an empty fingerprint."""
    words, hashes = f"{name}_words", f"{name}_hashes"
    split = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    df = df.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))
    n = F.size(words)
    several = F.transform(F.sequence(F.lit(0), n - WORDS), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]))
    df = df.withColumn(hashes, F.when(n >= WORDS, several).when(n > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>")))
    return df.withColumn(name, F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)).drop(words, hashes)


def merge(a: Column, b: Column) -> Column:
    """Fingerprint of the union of both shingle sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated intersection over union; 1 for two empty fingerprints."""
    union = merge(a, b)
    return F.when(F.size(union) == 0, 1.0).otherwise(F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles, from how densely the hashes lie."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / share)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    union = resemblance(a, b) * distinct_shingles(merge(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), union / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """Sixteen hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
