"""Boundary cases of the monthly stock and flows, the attrition analysis and the feature table."""

import datetime as dt

import pytest

from hrforge.plans import features
from hrforge.plans.warehouse import Warehouse
from tests.fixtures import DEPARTMENTS, JOBS, LOCATIONS, SIX, SIX_EVENTS, D, employee, write_raw


@pytest.fixture(scope="module")
def six(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("six"))
    write_raw(spark, folder, employees=SIX, workforce_events=SIX_EVENTS, jobs=JOBS, departments=DEPARTMENTS, locations=LOCATIONS)
    return Warehouse.at(spark, folder)


def test_feature_tenure_and_label(six):
    published, quarantined = features.attrition_features(six, [D("2024-03-01")])
    got = {r["employee_id"]: (r["tenure_months"], r["voluntary_exit_label"]) for r in published.collect()}
    assert got == {"E1": (2, False), "E3": (0, True), "E4": (9, False), "E6": (1, False)}
    assert quarantined.count() == 0
    assert published.columns == features.FEATURE_COLUMNS
    assert published.schema == features.FEATURE_CONTRACT.schema or [
        (f.name, f.dataType) for f in published.schema.fields
    ] == [(c.name, c.dtype) for c in features.FEATURE_CONTRACT.columns]


def test_enps_rounding_and_snapshot_gate(spark, tmp_path):
    def survey(sid, eid, date, cat):
        return dict(survey_id=sid, employee_id=eid, survey_date=D(date), enps_score=5, response_category=cat,
                    engagement_score=3.0, manager_relationship_score=3.0)

    plus = ["PROMOTER"] * 3 + ["DETRACTOR"] * 2 + ["PASSIVE"] * 3
    minus = ["PROMOTER"] * 2 + ["DETRACTOR"] * 3 + ["PASSIVE"] * 3
    surveys = [survey(f"P{i}", "A", "2024-01-10", c) for i, c in enumerate(plus)]
    surveys += [survey(f"M{i}", "B", "2024-01-10", c) for i, c in enumerate(minus)]
    surveys += [survey("S1", "C", "2024-03-01", "PROMOTER"), survey("S2", "C", "2024-03-02", "DETRACTOR")]
    emps = [employee(e, "2020-01-01") for e in "ABC"]
    folder = write_raw(spark, str(tmp_path), employees=emps, survey_responses=surveys, jobs=JOBS)
    published, _ = features.attrition_features(Warehouse.at(spark, folder), [D("2024-03-01")])
    got = {r["employee_id"]: r["enps"] for r in published.collect()}
    assert got == {"A": 13, "B": -13, "C": 100}


def test_later_surveys_change_no_feature(spark, tmp_path):
    emps = [employee("A", "2020-01-01"), employee("B", "2020-01-01")]
    base = [dict(survey_id="S1", employee_id="A", survey_date=D("2024-06-01"), enps_score=9, response_category="PROMOTER",
                 engagement_score=4.0, manager_relationship_score=4.5)]
    later = base + [dict(survey_id="S2", employee_id="A", survey_date=D("2024-07-02"), enps_score=0, response_category="DETRACTOR",
                         engagement_score=1.0, manager_relationship_score=1.0),
                    dict(survey_id="S3", employee_id="B", survey_date=D("2024-08-01"), enps_score=0, response_category="DETRACTOR",
                         engagement_score=1.0, manager_relationship_score=1.0)]
    a = write_raw(spark, str(tmp_path / "a"), employees=emps, survey_responses=base, jobs=JOBS)
    b = write_raw(spark, str(tmp_path / "b"), employees=emps, survey_responses=later, jobs=JOBS)
    fa, _ = features.attrition_features(Warehouse.at(spark, a))
    fb, _ = features.attrition_features(Warehouse.at(spark, b))
    assert sorted(map(str, fa.collect())) == sorted(map(str, fb.collect()))


def test_null_gender_is_quarantined(spark, tmp_path):
    emps = [employee("A", "2020-01-01"), employee("B", "2020-01-01", gender=None)]
    folder = write_raw(spark, str(tmp_path), employees=emps, jobs=JOBS)
    published, quarantined = features.attrition_features(Warehouse.at(spark, folder))
    assert [r["employee_id"] for r in published.collect()] == ["A"]
    assert [r["employee_id"] for r in quarantined.collect()] == ["B"]


def test_quarterly_snapshots_equal_single_builds(spark, tmp_path):
    emps = [employee("A", "2021-05-01"), employee("B", "2022-02-01", "2023-03-01", "term_voluntary"), employee("C", "2023-01-01")]
    surveys = [dict(survey_id=f"S{i}", employee_id="A", survey_date=d, enps_score=9, response_category=c,
                    engagement_score=float(i % 5 + 1), manager_relationship_score=2.0)
               for i, (d, c) in enumerate([(D("2022-03-01"), "PROMOTER"), (D("2022-09-01"), "DETRACTOR"), (D("2023-01-01"), "PASSIVE")])]
    folder = write_raw(spark, str(tmp_path), employees=emps, survey_responses=surveys, jobs=JOBS)
    wh = Warehouse.at(spark, folder)
    snaps = features.quarter_starts(dt.date(2022, 1, 1), dt.date(2023, 7, 1))
    many, _ = features.attrition_features(wh, snaps)
    single = []
    for s in snaps:
        one, _ = features.attrition_features(wh, [s])
        single += one.collect()
    assert sorted(map(str, many.collect())) == sorted(map(str, single))


def test_contract_drift_fails(spark):
    from hrforge.operators.contract import ContractViolation, conform

    df = spark.createDataFrame([("A", 1)], "employee_id string, tenure_months int")
    with pytest.raises(ContractViolation):
        conform(df, features.FEATURE_CONTRACT)


def test_history_headcount_sums_to_trend(spark, data_root):
    from hrforge import jobs

    folder = str(data_root / "sf0.01")
    by_hist = {}
    for r in jobs.headcount_by_history(spark, folder).collect():
        by_hist[r["month_start"]] = by_hist.get(r["month_start"], 0) + r["headcount"]
    trend = {r["month_start"]: r["headcount"] for r in jobs.workforce_trend(spark, folder).collect() if r["headcount"]}
    assert by_hist == trend


def test_breakdown_company_rows_equal_kpis(spark, data_root):
    from hrforge import jobs

    folder = str(data_root / "sf0.01")
    kpis = {r["quarter_start"]: (r["avg_headcount"], r["hire_count"], r["total_term_count"]) for r in jobs.workforce_kpis(spark, folder).collect()}
    rows = jobs.workforce_breakdown(spark, folder).filter("grouping_level = 'all'").collect()
    allq = {r["quarter_start"]: (r["avg_headcount"], r["hire_count"], r["total_term_count"]) for r in rows}
    assert allq.keys() <= kpis.keys()
    assert all(allq[q] == pytest.approx(kpis[q]) for q in allq)


def test_require_and_coerce(spark):
    from pyspark.errors import PySparkException

    from hrforge.sources.raw import coerce, require

    text = spark.createDataFrame([("D1", "Data"), (None, "Ops")], "dept_id string, dept_name string")
    with pytest.raises(PySparkException):
        require(text, ["dept_id"]).collect()
    jobs_text = spark.createDataFrame(
        [("J1", "T", "IC1", "F", "True", "STANDARD", "75000"), ("J2", "T", "IC1", "F", "", "STANDARD", "75000")],
        ",".join(f"c{i} string" for i in range(7)),
    ).toDF("job_id", "job_title", "job_level", "job_family", "is_critical_role", "skill_scarcity_tier", "band_midpoint")
    got = [(r["is_critical_role"], r["band_midpoint"]) for r in coerce(jobs_text, "jobs").collect()]
    assert got == [(True, 75000), (None, 75000)]
