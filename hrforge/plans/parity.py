"""Profile of the feature table and the comparison of two profiles (two builds of the same table)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrforge.operators.profile import compare_profiles

EXACT_METRICS = [
    "row_count", "employee_count", "label_positive_count", "min_tenure_months", "max_tenure_months",
    "min_age", "max_age", "count_gender_m", "count_gender_f", "count_gender_nb", "count_critical_role",
    "min_successor_count", "max_successor_count",
]
DATE_METRICS = ["min_snapshot_date", "max_snapshot_date"]
RELATIVE_METRICS = [
    "label_positive_rate", "avg_tenure_months", "std_tenure_months", "min_compa_ratio", "max_compa_ratio",
    "avg_compa_ratio", "std_compa_ratio", "avg_age", "std_age", "avg_successor_count",
]


def feature_profile(features: DataFrame, table_name: str = "attrition_features") -> DataFrame:
    """One row of counts, date bounds, label rate, min/max/mean/sample stddev of tenure, compa-ratio
    and age, gender and critical-role counts and successor statistics, from one aggregate."""
    t, c, a, s = (F.col(x) for x in ["tenure_months", "compa_ratio", "age_at_window_close", "successor_count"])
    agg = features.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("employee_id").alias("employee_count"),
        F.min("snapshot_date").alias("min_snapshot_date"),
        F.max("snapshot_date").alias("max_snapshot_date"),
        F.count_if(F.col("voluntary_exit_label")).alias("label_positive_count"),
        F.min(t).alias("min_tenure_months"), F.max(t).alias("max_tenure_months"),
        F.avg(t).alias("avg_tenure_months"), F.stddev_samp(t).alias("std_tenure_months"),
        F.min(c).alias("min_compa_ratio"), F.max(c).alias("max_compa_ratio"),
        F.avg(c).alias("avg_compa_ratio"), F.stddev_samp(c).alias("std_compa_ratio"),
        F.min(a).alias("min_age"), F.max(a).alias("max_age"),
        F.avg(a).alias("avg_age"), F.stddev_samp(a).alias("std_age"),
        F.count_if(F.col("gender") == "M").alias("count_gender_m"),
        F.count_if(F.col("gender") == "F").alias("count_gender_f"),
        F.count_if(F.col("gender") == "NB").alias("count_gender_nb"),
        F.count_if(F.col("is_critical_role")).alias("count_critical_role"),
        F.min(s).alias("min_successor_count"), F.max(s).alias("max_successor_count"),
        F.avg(s).alias("avg_successor_count"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "row_count", "employee_count", "min_snapshot_date", "max_snapshot_date", "label_positive_count",
        F.try_divide(F.col("label_positive_count").cast("double"), F.col("row_count")).alias("label_positive_rate"),
        "min_tenure_months", "max_tenure_months", "avg_tenure_months", "std_tenure_months",
        "min_compa_ratio", "max_compa_ratio", "avg_compa_ratio", "std_compa_ratio",
        "min_age", "max_age", "avg_age", "std_age",
        "count_gender_m", "count_gender_f", "count_gender_nb", "count_critical_role",
        "min_successor_count", "max_successor_count", "avg_successor_count",
    )


def feature_parity(profile_a: DataFrame, profile_b: DataFrame, rel_tol: float = 0.001) -> DataFrame:
    return compare_profiles(profile_a, profile_b, EXACT_METRICS, DATE_METRICS, RELATIVE_METRICS, rel_tol)


def parity_verdict(parity: DataFrame) -> bool:
    """True when every metric passed (reads one aggregate row)."""
    row = parity.agg(F.bool_and("passed").alias("ok"), F.count(F.lit(1)).alias("n")).first()
    return bool(row["ok"]) if row["n"] else True
