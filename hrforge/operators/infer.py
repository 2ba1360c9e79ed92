"""Types of text columns, inferred from every value.

One aggregate over all rows counts, for each column and each type, the values that fit, so the answer doesn't
depend on a sample, on the order of the rows or on how they are dealt over files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY, _TIME = r"\d{4}-\d{2}-\d{2}", r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_ZONE = r" ?(Z|UTC|[+-]\d{2}(:?\d{2})?)"


def _reads_as(kind: str, pattern: str) -> Callable[[Column], Column]:
    return lambda c: c.rlike(f"^(?:{pattern})$") & ~c.contains("\n") & c.try_cast(kind).isNotNull()


# In order: the first type that every value fits is the narrowest.
FITS: dict[str, Callable[[Column], Column]] = {
    "boolean": lambda c: F.lower(c).isin("true", "false"),
    "bigint": _reads_as("bigint", r"[+-]?\d+"),
    "double": _reads_as("double", r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)"),
    "date": _reads_as("date", _DAY),
    "timestamp": _reads_as("timestamp", rf"{_DAY}([T ]{_TIME}({_ZONE})?)?"),
    "string": lambda c: F.lit(True),
}


# What else fits a type: the narrower types whose values it takes.
TAKES = {"double": ["bigint"], "timestamp": ["date"]}


def narrowest_type(c: Column) -> Column:
    """The first type that the text ``c`` fits. Numbers and days begin with a sign, point or digit, which all sort
    before ":", so most words need no pattern."""
    word = (c >= ":") & (c != "Infinity") & ~FITS["boolean"](c)
    return F.when(word, "string").otherwise(F.coalesce(*[F.when(fits(c), kind) for kind, fits in FITS.items()]))


def infer_types(text: DataFrame, declared: dict[str, str]) -> DataFrame:
    """One row per column of ``text`` (all strings; an empty field is NULL or empty): column_name,
    inferred_type (NULL if every field is empty), declared_type, filled_count, misfit_count (values that
    don't fit the declared type) and first_misfit (the smallest of them). Blanks belong to the value. A column
    missing in ``declared`` counts as declared string."""
    values = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(f"value_{i}") for i, name in enumerate(text.columns)]
    typed = text.select(*values).select("*", *[F.when(F.col(f"value_{i}").isNotNull(), narrowest_type(F.col(f"value_{i}"))).alias(f"type_{i}") for i in range(len(values))])
    counts, columns = [], []
    for i, name in enumerate(text.columns):
        c, kind, want = F.col(f"value_{i}"), F.col(f"type_{i}"), declared.get(name, "string")
        wrong = F.lit(False) if want == "string" else ~kind.isin(want, *TAKES.get(want, []))
        counts += [F.count(c).alias(f"filled_{i}"), F.count_if(wrong).alias(f"wrong_{i}"), F.min(F.when(wrong, c)).alias(f"first_{i}")]
        counts += [F.count_if(kind.isin(k, *TAKES.get(k, []))).alias(f"{k}_{i}") for k in FITS if k != "string"]
        filled = F.col(f"filled_{i}")
        narrowest = F.coalesce(*[F.when(F.col(f"{k}_{i}") == filled, k) for k in FITS if k != "string"], F.lit("string"))
        columns.append(F.struct(
            F.lit(name.lower()).alias("column_name"), F.when(filled > 0, narrowest).alias("inferred_type"), F.lit(want).alias("declared_type"),
            filled.alias("filled_count"), F.col(f"wrong_{i}").alias("misfit_count"), F.col(f"first_{i}").alias("first_misfit"),
        ))
    return typed.agg(*counts).select(F.inline(F.array(*columns)))
