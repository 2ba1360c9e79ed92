"""Facts: staged events, pay, reviews and surveys with the employee's current organisation copied on.

Facts are left joins to the staged employees on ``employee_id``: an orphan keeps its row with NULL
employee columns, and an id exported twice with different values gives one row per version. The
employees side grows with the data, so it is a shuffled join. Survey responses, where one shared
account answers a large share of all responses, go through a salted join that spreads hot keys over
many tasks; for the other facts AQE splits a skewed join partition at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hrforge.operators.joins import lookup_join, salted_join


def fact_workforce_events(staged_events: DataFrame, staged_employees: DataFrame) -> DataFrame:
    emp = staged_employees.select("employee_id", "dept_id", "job_id", "location_id", "gender", "performance_tier")
    return staged_events.drop("recorded_at").join(emp, "employee_id", "left").select(
        "event_id", "employee_id", "event_date", "event_type", "is_regrettable", "is_voluntary_term",
        "is_involuntary_term", "is_any_term", "is_hire", "dept_id", "job_id", "location_id", "gender",
        "performance_tier",
    )


def fact_compensation(staged_pay: DataFrame, staged_employees: DataFrame, jobs_dim: DataFrame) -> DataFrame:
    """Pay records with the employee's current organisation and the current job's level, family and
    band midpoint (not the job held on the effective date)."""
    emp = staged_employees.select("employee_id", "dept_id", "job_id", "location_id", "gender")
    job = jobs_dim.select("job_id", "job_level", "job_family", "band_midpoint")
    with_emp = staged_pay.join(emp, "employee_id", "left")
    return lookup_join(with_emp, job, "job_id", "left").select(
        "comp_id", "employee_id", "effective_date", "salary", "currency", "pay_band_id", "compa_ratio",
        "dept_id", "job_id", "location_id", "gender", "job_level", "job_family", "band_midpoint",
    )


def fact_performance_ratings(staged_ratings: DataFrame, staged_employees: DataFrame) -> DataFrame:
    emp = staged_employees.select("employee_id", "dept_id", "job_id", "gender")
    return staged_ratings.join(emp, "employee_id", "left").select(
        "rating_id", "employee_id", "review_date", "review_cycle", "performance_rating", "potential_flag",
        "dept_id", "job_id", "gender",
    )


def fact_survey_responses(staged_surveys: DataFrame, staged_employees: DataFrame) -> DataFrame:
    """Responses with the respondent's organisation. A shared account can answer a large share of
    all responses, so the join salts keys holding at least 1% of the responses."""
    emp = staged_employees.select("employee_id", "dept_id", "location_id", "gender")
    return salted_join(staged_surveys, emp, "employee_id", "left").select(
        "survey_id", "employee_id", "survey_date", "enps_score", "response_category", "is_promoter",
        "is_detractor", "is_passive", "dept_id", "location_id", "gender", "engagement_score",
        "manager_relationship_score",
    )
