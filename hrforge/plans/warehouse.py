"""The model layer over one set of raw tables: staged views, dimensions and facts as lazy
DataFrames. Each property is a plan, not data; marts compose them and Catalyst optimises the whole."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hrforge.plans import dimensions, facts, staging
from hrforge.sources.raw import RawTables


# The attribute that holds each model.
ATTRIBUTES = {
    "stage_employees": "employees", "stage_events": "events", "stage_compensation": "compensation",
    "stage_ratings": "ratings", "stage_surveys": "surveys", "stage_succession": "succession",
    "dim_date": "dim_date", "dim_department": "dim_department", "dim_location": "dim_location", "dim_job": "dim_job",
    "fact_workforce_events": "fact_events", "fact_compensation": "fact_compensation",
    "fact_performance_ratings": "fact_ratings", "fact_survey_responses": "fact_surveys",
}


class Warehouse:
    def __init__(
        self,
        raw: RawTables,
        calendar_start: dt.date = dimensions.CALENDAR_START,
        calendar_end: dt.date = dimensions.CALENDAR_END,
    ):
        self.raw = raw
        self.spark: SparkSession = raw.spark
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    @classmethod
    def at(cls, spark: SparkSession, raw_dir: str, **kwargs) -> Warehouse:
        return cls(RawTables(spark, raw_dir), **kwargs)

    def model(self, name: str) -> DataFrame:
        return getattr(self, ATTRIBUTES[name])

    def use(self, name: str, stored: DataFrame) -> None:
        """Let every model asked for from now on read the ``stored`` rows of model ``name`` instead of computing them."""
        setattr(self, ATTRIBUTES[name], stored)

    # staged views
    @cached_property
    def employees(self) -> DataFrame:
        return staging.stage(self.raw.employees, "stage_employees")

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage(self.raw.workforce_events, "stage_events")

    @cached_property
    def compensation(self) -> DataFrame:
        return staging.stage(self.raw.compensation, "stage_compensation")

    @cached_property
    def ratings(self) -> DataFrame:
        return staging.stage(self.raw.performance_ratings, "stage_ratings")

    @cached_property
    def surveys(self) -> DataFrame:
        return staging.stage(self.raw.survey_responses, "stage_surveys")

    @cached_property
    def succession(self) -> DataFrame:
        return staging.stage(self.raw.succession_plan, "stage_succession")

    # dimensions
    @cached_property
    def dim_job(self) -> DataFrame:
        return dimensions.dim_job(self.raw.jobs)

    @cached_property
    def dim_department(self) -> DataFrame:
        return dimensions.dim_department(self.raw.departments)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.raw.locations)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.raw.workforce_events, self.calendar_start, self.calendar_end)

    @cached_property
    def window_months(self) -> DataFrame:
        return dimensions.window_months(self.raw.workforce_events, self.calendar_start, self.calendar_end)

    @cached_property
    def _window_month_bounds(self):
        return dimensions.window_month_range(self.raw.workforce_events, self.calendar_start, self.calendar_end)

    def window_month_bounds(self):
        """First and last window month starts as date literals."""
        return self._window_month_bounds

    # facts
    @cached_property
    def fact_events(self) -> DataFrame:
        return facts.fact_workforce_events(self.events, self.employees)

    @cached_property
    def fact_compensation(self) -> DataFrame:
        return facts.fact_compensation(self.compensation, self.employees, self.dim_job)

    @cached_property
    def fact_ratings(self) -> DataFrame:
        return facts.fact_performance_ratings(self.ratings, self.employees)

    @cached_property
    def fact_surveys(self) -> DataFrame:
        return facts.fact_survey_responses(self.surveys, self.employees)
