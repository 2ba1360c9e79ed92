"""Declared schemas of the raw HR tables and their REQUIRED columns."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B, F, TS = T.StringType(), T.DateType(), T.LongType(), T.BooleanType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("dept_id", S), ("dept_name", S)),
    "jobs": _schema(
        ("job_id", S), ("job_title", S), ("job_level", S), ("job_family", S),
        ("is_critical_role", B), ("skill_scarcity_tier", S), ("band_midpoint", L),
    ),
    "locations": _schema(("location_id", S), ("location_name", S), ("location_type", S), ("region", S)),
    "employees": _schema(
        ("employee_id", S), ("first_name", S), ("last_name", S), ("email", S), ("birth_date", D),
        ("age_at_hire", L), ("hire_date", D), ("job_id", S), ("gender", S), ("dept_id", S),
        ("location_id", S), ("manager_id", S), ("perf_tier", L), ("compa_ratio", F),
        ("exit_date", D), ("exit_type", S),
    ),
    "workforce_events": _schema(
        ("event_id", S), ("employee_id", S), ("event_date", D), ("event_type", S),
        ("is_regrettable", B), ("recorded_at", TS),
    ),
    "compensation": _schema(
        ("comp_id", S), ("employee_id", S), ("effective_date", D), ("salary", F), ("currency", S),
        ("pay_band_id", S), ("compa_ratio", F),
    ),
    "performance_ratings": _schema(
        ("rating_id", S), ("employee_id", S), ("review_date", D), ("review_cycle", S), ("rating", L),
        ("potential_flag", S),
    ),
    "survey_responses": _schema(
        ("survey_id", S), ("employee_id", S), ("survey_date", D), ("enps_score", L),
        ("response_category", S), ("engagement_score", F), ("manager_relationship_score", F),
    ),
    "succession_plan": _schema(
        ("succession_id", S), ("employee_id", S), ("successor_readiness_count", L), ("is_critical_role", B),
    ),
    "employee_updates": _schema(
        ("extracted_at", TS), ("employee_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("hire_date", D), ("gender", S), ("birth_date", D), ("age_at_hire", L), ("job_id", S),
        ("dept_id", S), ("manager_id", S), ("location_id", S),
    ),
}

# The nine tables the warehouse models read; the change feed is the tenth raw table.
MODEL_TABLES = [
    "departments", "jobs", "locations", "employees", "workforce_events", "compensation",
    "performance_ratings", "survey_responses", "succession_plan",
]
RAW_TABLES = MODEL_TABLES + ["employee_updates"]


def required_columns(table: str) -> list[str]:
    """REQUIRED columns: the key column (except for the change feed), every employee_id, the change
    feed's extraction time, and the employee's birth date and age at hire."""
    names = RAW_SCHEMAS[table].fieldNames()
    required = [] if table == "employee_updates" else [names[0]]
    if "employee_id" in names and "employee_id" not in required:
        required.append("employee_id")
    if table == "employee_updates":
        required.append("extracted_at")
    if table == "employees":
        required += ["birth_date", "age_at_hire"]
    return required
