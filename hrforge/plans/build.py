"""Full warehouse build with data tests gating publication.

Order: raw load, source tests, staged views, dimensions, facts, Type 2 history and marts. Each model
carries declared tests; a model whose own tests or whose upstream models' tests fail is not published,
and the report says which failure blocked it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrforge.operators.checks import Test, run_tests
from hrforge.plans import features as feat
from hrforge.plans import marts
from hrforge.plans.history import HistoryStore, employee_history
from hrforge.plans.quality import GENDERS, EVENT_TYPES, POTENTIAL_FLAGS, RESPONSE_CATEGORIES, REVIEW_CYCLES, source_tests
from hrforge.plans.warehouse import ATTRIBUTES, Warehouse
from hrforge.sources.load import raw_load
from hrforge.sources.raw import RawTables
from hrforge.sources.sinks import publish

# Layer of each model and the models (or raw tables) it is built from.
MODELS: dict[str, tuple[str, list[str]]] = {
    "stage_employees": ("staging", ["raw.employees"]),
    "stage_events": ("staging", ["raw.workforce_events"]),
    "stage_compensation": ("staging", ["raw.compensation"]),
    "stage_ratings": ("staging", ["raw.performance_ratings"]),
    "stage_surveys": ("staging", ["raw.survey_responses"]),
    "stage_succession": ("staging", ["raw.succession_plan"]),
    "dim_date": ("core", ["raw.workforce_events"]),
    "dim_department": ("core", ["raw.departments"]),
    "dim_job": ("core", ["raw.jobs"]),
    "dim_location": ("core", ["raw.locations"]),
    "fact_workforce_events": ("core", ["stage_events", "stage_employees"]),
    "fact_compensation": ("core", ["stage_compensation", "stage_employees", "dim_job"]),
    "fact_performance_ratings": ("core", ["stage_ratings", "stage_employees"]),
    "fact_survey_responses": ("core", ["stage_surveys", "stage_employees"]),
    "employee_history": ("core", ["raw.employee_updates"]),
    "monthly_hires": ("marts", ["raw.workforce_events"]),
    "workforce_overview": ("marts", ["dim_date", "stage_employees", "dim_job", "dim_department", "fact_workforce_events"]),
    "attrition_analysis": ("marts", ["fact_workforce_events", "stage_employees", "dim_job", "stage_ratings"]),
    "attrition_features": ("marts", ["stage_employees", "dim_job", "stage_succession", "fact_survey_responses"]),
}

SCORE_RANGE = (1.0, 5.0)


def _t(model: str, col: str, kind: str, arg=None, where: str | None = None) -> Test:
    return Test(model, col, kind, arg, where)


def model_test_list() -> list[Test]:
    """The declared tests on staged views, dimensions, facts, history and the feature mart."""
    nn, un, av, rg = "not_null", "unique", "accepted_values", "accepted_range"
    tests = [
        _t("stage_employees", "employee_id", nn), _t("stage_employees", "employee_id", un),
        _t("stage_employees", "hire_date", nn), _t("stage_employees", "gender", nn),
        _t("stage_employees", "gender", av, GENDERS), _t("stage_employees", "job_id", nn),
        _t("stage_employees", "performance_tier", nn), _t("stage_employees", "performance_tier", av, [1, 2, 3, 4, 5]),
        _t("stage_employees", "compa_ratio", nn), _t("stage_employees", "exit_type", av, ["term_voluntary", "term_involuntary"]),
        _t("stage_events", "event_id", nn), _t("stage_events", "event_id", un), _t("stage_events", "employee_id", nn),
        _t("stage_events", "event_date", nn), _t("stage_events", "event_type", nn),
        _t("stage_events", "event_type", av, EVENT_TYPES), _t("stage_events", "is_regrettable", nn),
        _t("stage_compensation", "comp_id", nn), _t("stage_compensation", "comp_id", un),
        _t("stage_compensation", "employee_id", nn), _t("stage_compensation", "effective_date", nn),
        _t("stage_compensation", "salary", nn), _t("stage_compensation", "compa_ratio", nn),
        _t("stage_compensation", "currency", nn), _t("stage_compensation", "currency", av, ["USD"]),
        _t("stage_ratings", "rating_id", nn), _t("stage_ratings", "rating_id", un), _t("stage_ratings", "employee_id", nn),
        _t("stage_ratings", "review_date", nn), _t("stage_ratings", "review_cycle", nn),
        _t("stage_ratings", "review_cycle", av, REVIEW_CYCLES), _t("stage_ratings", "performance_rating", nn),
        _t("stage_ratings", "performance_rating", av, [1, 2, 3, 4, 5]), _t("stage_ratings", "potential_flag", nn),
        _t("stage_ratings", "potential_flag", av, POTENTIAL_FLAGS),
        _t("stage_surveys", "survey_id", nn), _t("stage_surveys", "survey_id", un), _t("stage_surveys", "employee_id", nn),
        _t("stage_surveys", "survey_date", nn), _t("stage_surveys", "enps_score", nn),
        _t("stage_surveys", "response_category", nn), _t("stage_surveys", "response_category", av, RESPONSE_CATEGORIES),
        _t("stage_surveys", "engagement_score", nn), _t("stage_surveys", "engagement_score", rg, SCORE_RANGE),
        _t("stage_surveys", "manager_relationship_score", nn), _t("stage_surveys", "manager_relationship_score", rg, SCORE_RANGE),
        _t("stage_succession", "succession_id", nn), _t("stage_succession", "succession_id", un),
        _t("stage_succession", "employee_id", nn), _t("stage_succession", "successor_readiness_count", nn),
        _t("stage_succession", "is_critical_role", nn),
        _t("dim_date", "date_day", nn), _t("dim_date", "date_day", un), _t("dim_date", "month_start", nn), _t("dim_date", "year", nn),
        _t("dim_department", "dept_id", nn), _t("dim_department", "dept_id", un), _t("dim_department", "dept_name", nn),
        _t("dim_job", "job_id", nn), _t("dim_job", "job_id", un), _t("dim_job", "job_level", nn),
        _t("dim_job", "is_critical_role", nn), _t("dim_job", "band_midpoint", nn),
        _t("dim_location", "location_id", nn), _t("dim_location", "location_id", un),
        _t("dim_location", "location_name", nn), _t("dim_location", "location_type", nn),
        _t("fact_workforce_events", "event_id", nn), _t("fact_workforce_events", "event_id", un),
        _t("fact_workforce_events", "employee_id", nn), _t("fact_workforce_events", "event_date", nn),
        _t("fact_workforce_events", "event_type", nn), _t("fact_workforce_events", "is_regrettable", nn),
        _t("fact_compensation", "comp_id", nn), _t("fact_compensation", "comp_id", un),
        _t("fact_compensation", "employee_id", nn), _t("fact_compensation", "effective_date", nn),
        _t("fact_compensation", "salary", nn), _t("fact_compensation", "compa_ratio", nn),
        _t("fact_performance_ratings", "rating_id", nn), _t("fact_performance_ratings", "rating_id", un),
        _t("fact_performance_ratings", "employee_id", nn), _t("fact_performance_ratings", "review_date", nn),
        _t("fact_performance_ratings", "performance_rating", nn),
        _t("fact_survey_responses", "survey_id", nn), _t("fact_survey_responses", "survey_id", un),
        _t("fact_survey_responses", "employee_id", nn), _t("fact_survey_responses", "survey_date", nn),
        _t("fact_survey_responses", "enps_score", nn), _t("fact_survey_responses", "response_category", nn),
        _t("fact_survey_responses", "engagement_score", nn), _t("fact_survey_responses", "engagement_score", rg, SCORE_RANGE),
        _t("fact_survey_responses", "manager_relationship_score", nn),
        _t("fact_survey_responses", "manager_relationship_score", rg, SCORE_RANGE),
        _t("employee_history", "employee_id", nn), _t("employee_history", "hire_date", nn),
        _t("employee_history", "gender", nn), _t("employee_history", "gender", av, GENDERS),
        _t("employee_history", "birth_date", nn), _t("employee_history", "age_at_hire", nn),
        _t("employee_history", "age_at_hire", rg, (18, 70)), _t("employee_history", "job_id", nn),
        _t("employee_history", "dept_id_safe", nn), _t("employee_history", "manager_id_safe", nn),
        _t("employee_history", "location_id_safe", nn),
        _t("attrition_features", "employee_id", un),
        _t("attrition_features", "age_at_window_close", rg, (18, 100)),
        _t("attrition_features", "gender", av, GENDERS),
        _t("attrition_features", "engagement_score", rg, SCORE_RANGE, "engagement_score is not null"),
        _t("attrition_features", "manager_relationship_score", rg, SCORE_RANGE, "manager_relationship_score is not null"),
    ]
    return tests


def model_frames(
    wh: Warehouse, history: DataFrame, features: Callable[[], tuple[DataFrame, DataFrame]] | None = None
) -> dict[str, tuple[Callable[[], DataFrame], list[str]]]:
    """Every model of the build, those it depends on first, with its partition columns. ``features`` gives the
    published and the quarantined feature rows, if a caller needs both."""
    features = features or partial(feat.attrition_features, wh)
    found = {name: (partial(wh.model, name), []) for name in ATTRIBUTES}
    return found | {
        "employee_history": (lambda: history, []),
        "monthly_hires": (lambda: marts.monthly_hires(wh.raw.workforce_events), []),
        "workforce_overview": (lambda: marts.workforce_overview(wh), ["month_start"]),
        "attrition_analysis": (lambda: marts.attrition_analysis(wh), []),
        "attrition_features": (lambda: features()[0], ["snapshot_date"]),
    }


def materialize(wh: Warehouse, models: dict[str, tuple[Callable[[], DataFrame], list[str]]], area: str) -> dict[str, DataFrame]:
    """Write every model once to the build area and return the written copies. Later models, tests and
    publication read these instead of computing a model again from the raw tables."""
    out = {}
    for name, (build, parts) in models.items():
        df, path = build(), f"{area}/{name}"
        writer = df.write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        back = df.sparkSession.read.parquet(path)
        out[name] = back.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in df.schema.fields])
        if name in ATTRIBUTES:
            wh.use(name, out[name])
    return out


def _failing(rows, key: str, prefix: str = "") -> set[str]:
    return {f"{prefix}{r[key]}" for r in rows if not r["passed"]}


def upstream(model: str) -> set[str]:
    """Every model and raw table that ``model`` is built from, transitively."""
    seen: set[str] = set()
    todo = list(MODELS.get(model, ("", []))[1])
    while todo:
        m = todo.pop()
        if m not in seen:
            seen.add(m)
            todo += MODELS.get(m, ("", []))[1]
    return seen


def blocked_by(model: str, failing: Iterable[str]) -> list[str]:
    failing = set(failing)
    return sorted((upstream(model) | {model}) & failing)


RESULT_COLUMNS = "layer string, model string, column_name string, test string, failing_rows bigint, passed boolean, blocked boolean, blocked_by string"


def _test_report(spark: SparkSession, model_rows, source_rows) -> DataFrame:
    failing = _failing(model_rows, "table_name") | _failing(source_rows, "table_name", "raw.")
    rows = []
    for r in model_rows:
        m = r["table_name"]
        blockers = [b for b in blocked_by(m, failing) if b != m]
        rows.append((MODELS[m][0], m, r["column_name"], r["test"], r["failing_rows"], r["passed"], bool(blockers), ",".join(blockers) or None))
    return spark.createDataFrame(rows, RESULT_COLUMNS)


def model_tests(wh: Warehouse, history: DataFrame, area: str) -> DataFrame:
    """Results of the declared model tests on the models written once to ``area``; ``blocked`` marks
    tests of a model whose upstream models (or raw tables) fail tests of their own. The result has one
    row per declared test, so it is collected and returned as a small table."""
    built = materialize(wh, {k: v for k, v in model_frames(wh, history).items() if k in {t.table for t in model_test_list()}}, area)
    model_rows = run_tests(built, model_test_list()).collect()
    source_rows = source_tests(wh.raw).collect()
    return _test_report(wh.spark, model_rows, source_rows)


def warehouse_build(spark: SparkSession, source_dir: str, root: str, gate: bool = True) -> DataFrame:
    """Load the raw tables, test them, build every model once into a build area, test the built
    models and publish those whose tests (and whose upstream models' tests) pass. With
    ``gate=False`` failing tests are reported but everything is published.
    Returns one row per model: layer, published, row count and the failures that blocked it."""
    loaded = {r["table_name"]: r for r in raw_load(spark, source_dir, root).collect()}
    wh = Warehouse(RawTables(spark, f"{root}/raw", suffix=""))
    store = HistoryStore(spark, f"{root}/core/employee_history_store")
    history = employee_history(store, wh.raw.employee_updates)
    area = f"{root}/build/run-{uuid.uuid4().hex}"
    features = cache(partial(feat.attrition_features, wh, keep=True))  # worked out once for the mart and the quarantine
    models = model_frames(wh, history, features)
    built = materialize(wh, models, area)
    model_rows = run_tests({k: built[k] for k in {t.table for t in model_test_list()}}, model_test_list()).collect()
    source_rows = source_tests(wh.raw).collect()
    failing = _failing(model_rows, "table_name") | _failing(source_rows, "table_name", "raw.")
    failing |= {f"raw.{t}" for t, r in loaded.items() if not r["loaded"]}

    report = []
    for model, (_, parts) in models.items():
        layer = MODELS[model][0]
        blockers = blocked_by(model, failing)
        ok = not blockers or not gate
        rows = None
        if ok:
            path = publish(built[model], root, layer, model, partition_by=parts)
            rows = spark.read.parquet(path).count()
        report.append((layer, model, ok, rows, ",".join(blockers) or None))
    if not gate or not blocked_by("attrition_features", failing):
        publish(features()[1], root, "quarantine", "attrition_features")
    return spark.createDataFrame(report, "layer string, model string, published boolean, row_count bigint, blocked_by string")
