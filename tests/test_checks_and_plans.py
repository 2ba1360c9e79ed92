"""Each data check passes clean rows and fails a seeded defect; plans of the heavy queries use no
Python UDF and no Cartesian product; the retention model beats chance on held-out snapshots."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hrforge import jobs
from hrforge.operators import checks
from hrforge.plans import model, pay, quality
from hrforge.sources.raw import RawTables
from tests.fixtures import DEPARTMENTS, JOBS, LOCATIONS, SIX, D, employee, event, write_raw


def test_timeline_checks_find_seeded_defects(spark, tmp_path):
    clean = [employee("A", "2022-01-01"), employee("B", "2022-01-01", manager_id="A")]
    evs = [event("H1", "A", "2022-01-01", "hire"), event("H2", "B", "2022-01-01", "hire")]
    ok = write_raw(spark, str(tmp_path / "ok"), employees=clean, workforce_events=evs, jobs=JOBS, departments=DEPARTMENTS, locations=LOCATIONS)
    assert all(r["passed"] for r in quality.timeline_checks(RawTables(spark, ok)).collect())
    assert all(r["passed"] for r in quality.foreign_key_integrity(RawTables(spark, ok)).collect())

    dirty = clean + [employee("C", "2022-01-01", age_at_hire=17, manager_id="ZZ")]
    bad_evs = evs + [event("X1", "A", "2021-06-01", "promote"), event("X2", "B", "2022-01-01", "promote"),
                     event("X3", "Q", "2022-02-01", "hire")]
    bad = write_raw(spark, str(tmp_path / "bad"), employees=dirty, workforce_events=bad_evs, jobs=JOBS, departments=DEPARTMENTS, locations=LOCATIONS)
    got = {r["check"]: (r["violations"], r["sample_keys"]) for r in quality.timeline_checks(RawTables(spark, bad)).collect()}
    assert got == {"events_before_hire": (1, ["A"]), "same_day_events": (1, ["B"]), "orphan_events": (1, ["Q"]),
                   "under_age_hires": (1, ["C"])}
    fk = {r["child"]: (r["orphan_count"], r["sample_keys"]) for r in quality.foreign_key_integrity(RawTables(spark, bad)).collect()}
    assert fk["employees.manager_id"] == (1, ["ZZ"]) and fk["workforce_events.employee_id"] == (1, ["Q"])


def test_source_tests_count_failing_rows(spark, tmp_path):
    emps = [employee("A", "2022-01-01"), employee("A", "2022-01-01"), employee("B", None, gender="X", age_at_hire=71)]
    folder = write_raw(spark, str(tmp_path), employees=emps, jobs=JOBS, departments=DEPARTMENTS, locations=LOCATIONS)
    got = {(r["table_name"], r["column_name"], r["test"]): r["failing_rows"] for r in quality.source_tests(RawTables(spark, folder)).collect()}
    assert len(got) == 47
    assert got[("employees", "employee_id", "unique")] == 1
    assert got[("employees", "hire_date", "not_null")] == 1
    assert got[("employees", "gender", "accepted_values")] == 1
    assert got[("employees", "age_at_hire", "accepted_range")] == 1
    assert got[("jobs", "job_id", "unique")] == 0


def test_key_tests_share_one_aggregate_and_join_no_tables(spark):
    # Invented keys: A is repeated, X and Y have no parent, NULL is never a failure.
    tables = {"parents": spark.createDataFrame([("A",), ("A",), ("B",), (None,), (None,)], "id string"),
              "first": spark.createDataFrame([("A",), ("X",), ("X",), (None,)], "fk string"),
              "second": spark.createDataFrame([("B",), ("Y",)], "fk string"),
              "empty": spark.createDataFrame([], "fk string")}
    tests = [checks.Test("parents", "id", "unique"), *[checks.Test(t, "fk", "relationships", ("parents", "id")) for t in ("first", "second", "empty")]]
    found = checks.run_tests(tables, tests)
    assert {r["table_name"]: (r["failing_rows"], r["passed"]) for r in found.collect()} == {
        "parents": (1, False), "first": (2, False), "second": (1, False), "empty": (0, True)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_same_day_event_types_are_sorted(spark, tmp_path):
    evs = [event("1", "A", "2024-01-01", "promote"), event("2", "A", "2024-01-01", "hire"),
           event("3", "A", "2024-01-01", None), event("3", "A", "2024-01-01", None)]
    folder = write_raw(spark, str(tmp_path), workforce_events=evs)
    rows = quality.same_day_events(RawTables(spark, folder).workforce_events).collect()
    assert [(r["event_count"], r["event_types"]) for r in rows] == [(3, ["hire", "promote"])]


@pytest.mark.parametrize("name", ["workforce_overview", "attrition_features", "salary_as_of", "attrition_analysis",
                                  "headcount_by_history", "spearman_checks", "regrettable_calibration"])
def test_plans_have_no_python_udf_or_cartesian_product(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_retention_model_beats_chance_on_later_snapshots(spark):
    # Invented feature rows: the log-odds of a voluntary exit fall with engagement and tenure.
    rnd = random.Random(5)
    rows = []
    for snap in [dt.date(2022, 1, 1), dt.date(2022, 7, 1), dt.date(2023, 1, 1), dt.date(2023, 7, 1)]:
        for i in range(400):
            eng = rnd.uniform(1, 5)
            ten = rnd.randint(0, 120)
            p = 1.0 / (1.0 + math.exp(-(3.0 - 1.5 * eng - 0.02 * ten)))
            rows.append((f"E{i}", snap, ten, str(rnd.randint(1, 5)), rnd.uniform(0.8, 1.2), rnd.random() < 0.3,
                         rnd.randint(0, 3), rnd.randint(20, 60), rnd.choice(["M", "F", "NB"]), rnd.randint(-100, 100),
                         eng, rnd.uniform(1, 5), rnd.random() < p))
    from hrforge.plans.features import FEATURE_CONTRACT

    df = spark.createDataFrame(rows, FEATURE_CONTRACT.schema)
    scores, auc = model.voluntary_exit_model(df, dt.date(2022, 7, 1), dt.date(2023, 7, 1), dt.date(2023, 7, 1))
    assert auc > 0.75
    assert scores.count() == 400
    assert scores.filter((F.col("exit_probability") < 0) | (F.col("exit_probability") > 1)).count() == 0
    assert D("2023-07-01") == scores.first()["snapshot_date"]


def test_pay_of_every_month_is_not_sent_to_all_machines(spark, capsys):
    staff = spark.createDataFrame([("E1", "2024-01-01", None)], "employee_id string, hire_date string, exit_date string")
    staff = staff.selectExpr("employee_id", "date(hire_date) AS hire_date", "date(exit_date) AS exit_date")
    paid = [("P1", "E1", "2024-02-01", 1.0, 0.9), ("P2", "E1", "2024-02-01", 2.0, 1.0), ("P3", "E1", "2024-03-02", 3.0, 1.1)]
    paid = spark.createDataFrame(paid, "comp_id string, employee_id string, effective_date string, salary double, compa_ratio double")
    first, last = F.lit("2024-01-01").cast("date"), F.lit("2024-04-01").cast("date")
    found = pay.salary_as_of(staff, paid.withColumn("effective_date", F.to_date("effective_date")), first, last)
    assert [r["comp_id"] for r in found.orderBy("month_start").collect()] == [None, "P2", "P2", "P3"]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_keys_are_not_gathered_in_one_task(spark, tmp_path, capsys):
    folder = write_raw(spark, str(tmp_path / "keys"), employees=SIX)
    quality.foreign_key_integrity(RawTables(spark, folder)).explain()
    assert "SinglePartition" not in capsys.readouterr().out
