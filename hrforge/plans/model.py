"""Retention model: a logistic regression trained on point-in-time features and their forward
voluntary-exit label, evaluated on later snapshots and used to score active employees.

Training rows are the quarterly feature snapshots whose twelve-month label window has closed before the
first evaluated snapshot, so no exit counts on both sides. Of the columns that the contract tags as
features, those that hold today's values instead of the snapshot's are left out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrforge.plans.features import FEATURE_CONTRACT, LABEL_MONTHS

CATEGORICAL = ["gender"]
CURRENT_VALUES = {"performance_tier", "compa_ratio", "is_critical_role", "successor_count"}


def feature_columns(df: DataFrame) -> list[str]:
    """Columns a model may use: tagged ``is_feature`` in the column metadata, falling back to the
    contract when the tags are missing, and known at the snapshot date."""
    tagged = [f.name for f in df.schema.fields if (f.metadata or {}).get("is_feature")]
    names = tagged or [c.name for c in FEATURE_CONTRACT.columns if FEATURE_CONTRACT.is_feature(c)]
    return [c for c in names if c not in CURRENT_VALUES]


def prepare(df: DataFrame) -> DataFrame:
    """Numeric copies of the features: booleans and the text tier become doubles."""
    cols = feature_columns(df)
    out = df
    for c in cols:
        if c in CATEGORICAL:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit("UNKNOWN")))
        else:
            out = out.withColumn(f"_x_{c}", F.col(c).cast("double"))
    return out


def build_pipeline(df: DataFrame) -> Pipeline:
    cols = feature_columns(df)
    numeric = [f"_x_{c}" for c in cols if c not in CATEGORICAL]
    cats = [c for c in cols if c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=imputed, strategy="median")]
    for c in cats:
        stages += [
            StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_idx"], outputCols=[f"{c}_vec"], handleInvalid="keep"),
        ]
    stages.append(VectorAssembler(inputCols=imputed + [f"{c}_vec" for c in cats], outputCol="features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True))
    return Pipeline(stages=stages)


def train(features: DataFrame) -> PipelineModel:
    data = prepare(features).withColumn("label", F.col("voluntary_exit_label").cast("double"))
    return build_pipeline(features).fit(data)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(prepare(features))
    return scored.select(
        "employee_id", "snapshot_date",
        vector_to_array("probability")[1].alias("exit_probability"),
    )


def holdout_auc(model: PipelineModel, features: DataFrame) -> float:
    data = prepare(features).withColumn("label", F.col("voluntary_exit_label").cast("double"))
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return float(ev.evaluate(model.transform(data)))


def split_by_time(features: DataFrame, train_until: dt.date, test_until: dt.date) -> tuple[DataFrame, DataFrame]:
    """Snapshots up to ``train_until``, and those up to ``test_until`` on which all labels of the first are
    settled."""
    s = F.col("snapshot_date")
    settled = F.add_months(F.lit(train_until), LABEL_MONTHS)
    return features.filter(s <= F.lit(train_until)), features.filter((s >= settled) & (s <= F.lit(test_until)))


def voluntary_exit_model(
    features: DataFrame,
    train_until: dt.date,
    test_until: dt.date,
    score_at: dt.date,
) -> tuple[DataFrame, float]:
    """Train on snapshots up to ``train_until``, report ROC AUC on the snapshots up to ``test_until``,
    and return the scores of the employees in the ``score_at`` snapshot with that AUC."""
    train_df, test_df = split_by_time(features, train_until, test_until)
    model = train(train_df)
    auc = holdout_auc(model, test_df)
    current = features.filter(F.col("snapshot_date") == F.lit(score_at))
    return score(model, current).withColumn("holdout_auc", F.lit(auc)), auc


__all__: Sequence[str] = ["voluntary_exit_model", "train", "score", "holdout_auc", "feature_columns"]
