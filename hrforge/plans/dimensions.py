"""Dimensions: departments, locations and jobs (Type 1), and the daily calendar with the observation
window taken from the event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.functions import dates
from hrforge.functions.codes import HIRE, NO_DEPT, NO_LOC, SENTINEL_NAME

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2027, 1, 1)


def dim_department(departments: DataFrame) -> DataFrame:
    """Departments as exported plus one sentinel row for employees without a department."""
    sentinel = departments.sparkSession.range(1).select(
        F.lit(NO_DEPT).alias("dept_id"), F.lit(SENTINEL_NAME).alias("dept_name")
    )
    return departments.distinct().select("dept_id", "dept_name").unionByName(sentinel)


def dim_location(locations: DataFrame) -> DataFrame:
    sentinel = locations.sparkSession.range(1).select(
        F.lit(NO_LOC).alias("location_id"), F.lit(SENTINEL_NAME).alias("location_name"),
        F.lit("UNKNOWN").alias("location_type"), F.lit("UNKNOWN").alias("region"),
    )
    cols = ["location_id", "location_name", "location_type", "region"]
    return locations.distinct().select(*cols).unionByName(sentinel)


def dim_job(jobs: DataFrame) -> DataFrame:
    return jobs.distinct().select(
        "job_id", "job_title", "job_level", "job_family", "is_critical_role", "skill_scarcity_tier",
        "band_midpoint",
    )


def observation_window(events: DataFrame) -> DataFrame:
    """One row: from the month start of the earliest hire to the month end of the latest event of
    any type (NULL dates ignored)."""
    return events.agg(
        dates.month_start(F.min(F.when(F.col("event_type") == HIRE, F.col("event_date")))).alias(
            "observation_window_start"
        ),
        F.last_day(F.max("event_date")).alias("observation_window_end"),
    )


def window_bounds(events: DataFrame) -> tuple[Column, Column]:
    """The window bounds as date literals. One small aggregate (two dates) is read once, so every
    later use is a constant that Catalyst folds and pushes into scans instead of a subquery that
    would rescan the event log at each place it appears."""
    row = observation_window(events).first()
    lo, hi = row["observation_window_start"], row["observation_window_end"]
    return F.lit(lo).cast("date"), F.lit(hi).cast("date")


def day_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in ``[start, end)``, generated in parallel from a range."""
    n = (end - start).days
    return spark.range(max(n, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def window_month_range(
    events: DataFrame, calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END
) -> tuple[Column, Column]:
    """First and last month start of the calendar days inside the observation window; NULL, so no
    months, when the log has no hire or no dated event."""
    lo, hi = window_bounds(events)
    known = lo.isNotNull() & hi.isNotNull()
    first = F.when(known, dates.month_start(F.greatest(lo, F.lit(calendar_start))))
    last = F.when(known, dates.month_start(F.least(hi, F.date_sub(F.lit(calendar_end), 1))))
    return first, last


def window_months(
    events: DataFrame, calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END
) -> DataFrame:
    """Month starts of the calendar days that fall in the observation window, one row each."""
    first, last = window_month_range(events, calendar_start, calendar_end)
    months = events.sparkSession.range(1).select(F.explode(dates.month_starts_between(first, last)).alias("m"))
    return months.select(F.col("m").alias("month_start"))


def dim_date(
    events: DataFrame, calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END
) -> DataFrame:
    """The daily calendar ``[calendar_start, calendar_end)`` with period starts, labels, weekday
    fields (Sunday = 1) and the observation window flag."""
    spark = events.sparkSession
    lo, hi = window_bounds(events)
    d = F.col("date_day")
    return day_spine(spark, calendar_start, calendar_end).select(
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter_of_year"),
        F.month(d).cast("long").alias("month_of_year"),
        dates.month_start(d).alias("month_start"),
        dates.quarter_start(d).alias("quarter_start"),
        dates.year_start(d).alias("year_start"),
        F.date_format(d, "MMM yyyy").alias("month_label"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("quarter_label"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        ((d >= lo) & (d <= hi)).alias("is_in_observation_window"),
        lo.alias("observation_window_start"),
        hi.alias("observation_window_end"),
    )
