"""Aggregates kept up to date from streams of the event log and the survey responses.

Spark's state store keeps the ids seen so far and the sums of each group, spread over hashed parts, so a delivery
costs as much as its own rows and the groups it changes; earlier rows aren't read again. Copies (same
``event_id`` or ``survey_id``) count once. No watermark is set: a row counts however late it arrives and in
whatever order the files are read, and ids are kept for good. For long logs, let the session keep state on
disk (``hrforge.session`` does).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.functions import dates
from hrforge.functions.codes import HIRE, INVOLUNTARY, VOLUNTARY
from hrforge.streaming.sources import keep_latest, latest, read_table_stream

FILES_PER_BATCH = 1000

EVENT_COLUMNS = ["event_id", "event_date", "event_type"]
SURVEY_COLUMNS = [
    "survey_id", "employee_id", "survey_date", "response_category", "engagement_score", "manager_relationship_score",
]


def event_flows(events: DataFrame) -> DataFrame:
    """Monthly hire, voluntary and involuntary exit counts over a stream (or a batch) of events."""
    t = F.col("event_type")
    counted = events.filter(F.col("event_date").isNotNull() & t.isin(HIRE, VOLUNTARY, INVOLUNTARY))
    return counted.groupBy(dates.month_start("event_date").alias("month_start")).agg(
        F.count_if(t == HIRE).alias("hire_count"),
        F.count_if(t == VOLUNTARY).alias("voluntary_term_count"),
        F.count_if(t == INVOLUNTARY).alias("involuntary_term_count"),
    )


def run_event_flows(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Count the event files in ``folder`` that are new since the last run and return the monthly flows
    of all events read so far."""
    stream = read_table_stream(spark, folder, "workforce_events", files_per_batch).select(*EVENT_COLUMNS)
    flows = event_flows(stream.dropDuplicates(["event_id"]))
    keep_latest(flows, sink, checkpoint)
    return latest(spark, sink, flows.schema, "month_start")


def survey_sums(responses: DataFrame) -> DataFrame:
    cat = F.col("response_category")
    return responses.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(cat == "PROMOTER").alias("_p"),
        F.count_if(cat == "DETRACTOR").alias("_d"),
        F.sum("engagement_score").alias("_es"), F.count("engagement_score").alias("_ec"),
        F.sum("manager_relationship_score").alias("_ms"), F.count("manager_relationship_score").alias("_mc"),
        F.max("survey_date").alias("last_survey_date"),
    )


def finish_signals(sums: DataFrame) -> DataFrame:
    return sums.select(
        "employee_id", "responses",
        F.round(F.lit(100.0) * (F.col("_p") - F.col("_d")) / F.col("responses")).cast("long").alias("enps"),
        F.try_divide(F.col("_es"), F.col("_ec")).alias("engagement_score"),
        F.try_divide(F.col("_ms"), F.col("_mc")).alias("manager_relationship_score"),
        "last_survey_date",
    )


def survey_signals(responses: DataFrame) -> DataFrame:
    """Per-employee survey signals over distinct responses (batch or stream)."""
    return finish_signals(survey_sums(responses))


def run_survey_signals(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Add up the new survey files and return every respondent's signals over all responses read so far."""
    stream = read_table_stream(spark, folder, "survey_responses", files_per_batch).select(*SURVEY_COLUMNS)
    sums = survey_sums(stream.dropDuplicates(["survey_id"]))
    keep_latest(sums, sink, checkpoint)
    return finish_signals(latest(spark, sink, sums.schema, "employee_id"))
