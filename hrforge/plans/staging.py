"""Staged views of the raw tables.

Staging removes exact repeated rows, renames a few columns and derives flags; values are otherwise
left as exported, so data tests downstream still see the dirt. Each view is declared once, as its raw
table and its columns, and serves both as a DataFrame and as the text of a view in the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hrforge.functions.codes import HIRE, INVOLUNTARY, VOLUNTARY

STAGED: dict[str, tuple[str, list[str]]] = {
    "stage_employees": ("employees", [
        "employee_id", "first_name", "last_name", "email", "gender", "birth_date", "age_at_hire",
        "dept_id", "job_id", "location_id", "manager_id", "hire_date", "exit_date", "exit_type",
        "perf_tier AS performance_tier", "compa_ratio",
    ]),
    # types compare exactly; a NULL type gives NULL flags
    "stage_events": ("workforce_events", [
        "event_id", "employee_id", "event_date", "event_type", "is_regrettable", "recorded_at",
        f"event_type = '{VOLUNTARY}' AS is_voluntary_term", f"event_type = '{INVOLUNTARY}' AS is_involuntary_term",
        f"event_type IN ('{VOLUNTARY}', '{INVOLUNTARY}') AS is_any_term", f"event_type = '{HIRE}' AS is_hire",
    ]),
    "stage_compensation": ("compensation", [
        "comp_id", "employee_id", "effective_date", "salary", "currency", "pay_band_id", "compa_ratio",
    ]),
    "stage_ratings": ("performance_ratings", [
        "rating_id", "employee_id", "review_date", "review_cycle", "rating AS performance_rating", "potential_flag",
    ]),
    # flags come from the stored category, never from the score
    "stage_surveys": ("survey_responses", [
        "survey_id", "employee_id", "survey_date", "enps_score", "response_category",
        "response_category = 'PROMOTER' AS is_promoter", "response_category = 'DETRACTOR' AS is_detractor",
        "response_category = 'PASSIVE' AS is_passive", "engagement_score", "manager_relationship_score",
    ]),
    # at risk: a critical role with no ready successor, under three-valued logic
    "stage_succession": ("succession_plan", [
        "succession_id", "employee_id", "successor_readiness_count", "is_critical_role",
        "is_critical_role AND successor_readiness_count = 0 AS is_succession_risk",
    ]),
}


def stage(rows: DataFrame, view: str) -> DataFrame:
    """The staged ``view`` of the rows of its raw table. Differing rows of one id are all kept."""
    return rows.distinct().selectExpr(*STAGED[view][1])


def view_text(view: str, layer: str) -> str:
    """The same view as a SQL query on the raw table in the namespace ``layer``."""
    table, columns = STAGED[view]
    return f"SELECT {', '.join(columns)} FROM (SELECT DISTINCT * FROM {layer}.{table})"
