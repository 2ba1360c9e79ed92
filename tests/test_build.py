"""Warehouse build on a small clean dataset: every declared test passes, every model is published and
equals the model computed directly; a seeded defect blocks the dependants of the failing model."""

import datetime as dt

from hrforge.plans import build
from hrforge.plans.history import HistoryStore, employee_history
from hrforge.plans.warehouse import Warehouse
from hrforge.sources.load import raw_load
from tests.fixtures import DEPARTMENTS, JOBS, LOCATIONS, SIX, SIX_EVENTS, D, employee, event, write_raw

T = dt.datetime


def clean_tables():
    emps = [employee("E1", "2021-03-01", manager_id=None), employee("E2", "2022-01-10", manager_id="E1"),
            employee("E3", "2021-06-01", "2023-05-01", "term_voluntary", manager_id="E1")]
    evs = [event("V1", "E1", "2021-03-01", "hire"), event("V2", "E2", "2022-01-10", "hire"),
           event("V3", "E3", "2021-06-01", "hire"), event("V4", "E3", "2023-05-01", "term_voluntary", True)]
    comp = [dict(comp_id=f"C{i}", employee_id=e, effective_date=D(d), salary=80000.0 + i, currency="USD",
                 pay_band_id="BAND_IC1", compa_ratio=1.0) for i, (e, d) in enumerate([("E1", "2021-03-01"), ("E2", "2022-01-10"), ("E3", "2021-06-01")])]
    ratings = [dict(rating_id="R1", employee_id="E3", review_date=D("2022-12-01"), review_cycle="MID", rating=3, potential_flag="MID")]
    surveys = [dict(survey_id=f"S{i}", employee_id=e, survey_date=D("2024-02-01"), enps_score=9, response_category="PROMOTER",
                    engagement_score=4.0, manager_relationship_score=4.0) for i, e in enumerate(["E1", "E2"])]
    plans = [dict(succession_id="P1", employee_id="E1", successor_readiness_count=1, is_critical_role=False)]
    updates = [dict(extracted_at=T(2021, 4, 1, 2), employee_id="E1", first_name="Ann", last_name="Lee", email="e1@example.test",
                    hire_date=D("2021-03-01"), gender="F", birth_date=D("1990-01-01"), age_at_hire=30, job_id="J1",
                    dept_id="D1", manager_id=None, location_id="L1")]
    return dict(employees=emps, workforce_events=evs, compensation=comp, performance_ratings=ratings,
                survey_responses=surveys, succession_plan=plans, employee_updates=updates, jobs=JOBS,
                departments=DEPARTMENTS, locations=LOCATIONS)


def test_clean_build_publishes_every_model(spark, tmp_path):
    src = write_raw(spark, str(tmp_path / "src"), **clean_tables())
    root = str(tmp_path / "wh")
    report = {r["model"]: r for r in build.warehouse_build(spark, src, root).collect()}
    assert len(report) == len(build.MODELS)
    blocked = {m: r["blocked_by"] for m, r in report.items() if not r["published"]}
    assert blocked == {}
    wh = Warehouse.at(spark, src)
    for name, df in [("stage_employees", wh.employees), ("fact_workforce_events", wh.fact_events), ("dim_job", wh.dim_job)]:
        layer = build.MODELS[name][0]
        published = spark.read.parquet(f"{root}/{layer}/{name}").select(*df.columns)
        assert sorted(map(str, published.collect())) == sorted(map(str, df.collect()))
    loaded = spark.read.parquet(f"{root}/raw/employees")
    assert sorted(map(str, loaded.collect())) == sorted(map(str, spark.read.parquet(f"{src}/employees.parquet").collect()))


def test_model_tests_block_dependants_of_a_failure(spark, tmp_path):
    tables = clean_tables()
    tables["survey_responses"][0]["engagement_score"] = 5.5  # out of range on purpose
    src = write_raw(spark, str(tmp_path / "src"), **tables)
    wh = Warehouse.at(spark, src)
    hist = employee_history(HistoryStore(spark, str(tmp_path / "h")), wh.raw.employee_updates)
    results = build.model_tests(wh, hist, str(tmp_path / "area")).collect()
    assert len(results) == 110
    failing = {(r["model"], r["column_name"], r["test"]) for r in results if not r["passed"]}
    assert failing == {("stage_surveys", "engagement_score", "accepted_range"),
                       ("fact_survey_responses", "engagement_score", "accepted_range"),
                       ("attrition_features", "engagement_score", "accepted_range")}
    blocked = {r["model"] for r in results if r["blocked"]}
    assert {"fact_survey_responses", "attrition_features"} <= blocked
    assert "stage_employees" not in blocked and "dim_date" not in blocked


def test_raw_load_round_trip(spark, tmp_path):
    src = write_raw(spark, str(tmp_path / "src"), **clean_tables())
    report = {r["table_name"]: r["row_count"] for r in raw_load(spark, src, str(tmp_path / "wh")).collect()}
    for table, n in report.items():
        back = spark.read.parquet(f"{tmp_path}/wh/raw/{table}")
        orig = spark.read.parquet(f"{src}/{table}.parquet")
        assert back.count() == n == orig.count()
        assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_the_build_works_out_features_once(spark, tmp_path, monkeypatch):
    calls, work = [], build.feat.feature_rows
    monkeypatch.setattr(build.feat, "feature_rows", lambda *a, **k: calls.append(a) or work(*a, **k))
    src = write_raw(spark, str(tmp_path / "src"), employees=SIX, workforce_events=SIX_EVENTS, jobs=JOBS, departments=DEPARTMENTS, locations=LOCATIONS)
    build.warehouse_build(spark, src, str(tmp_path / "wh"), gate=False)
    assert len(calls) == 1
