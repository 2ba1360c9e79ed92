"""Pay position, spans, reporting levels, headcount bridge and CSV files on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hrforge import jobs
from hrforge.plans import organisation
from hrforge.session import checkpoint
from tests.fixtures import D, employee


def _update(eid, at, **kw):
    row = employee(eid, "2023-01-01", **kw)
    return row | {"extracted_at": dt.datetime.fromisoformat(at)}


HISTORY = "employee_id string, job_id string, dept_id_safe string, manager_id_safe string, valid_from timestamp, valid_to timestamp"
OPEN = dt.datetime(9999, 12, 31)


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        ("E1", "J1", "D1", "M1", dt.datetime(2023, 1, 1), dt.datetime(2024, 2, 1, 9)),
        ("E1", "J2", "D2", "M2", dt.datetime(2024, 2, 1, 9), OPEN),
        ("E2", "J1", "D1", "M1", dt.datetime(2023, 1, 1), OPEN),
        ("E3", "J1", "D1", "__NO_MGR__", dt.datetime(2023, 1, 1), OPEN),
    ]
    return spark.createDataFrame(rows, HISTORY)


def test_span_counts_the_line_sent_on_the_month_start(spark, history):
    rows = [("E1", D("2023-01-01"), None), ("E1", D("2023-06-01"), None), ("E2", D("2023-01-01"), D("2024-02-01")), ("E3", D("2023-01-01"), None)]
    staff = spark.createDataFrame(rows, "employee_id string, hire_date date, exit_date date")
    got = organisation.span_of_control_history(staff, history, F.lit(D("2024-01-01")), F.lit(D("2024-02-01"))).collect()
    assert {tuple(r) for r in got} == {(D("2024-01-01"), "M1", 2), (D("2024-02-01"), "M2", 1)}


def test_movement_bridges_each_quarter(spark, history):
    rows = [
        ("E1", D("2023-01-01"), None, "D9", "J1"),  # moves from D1 to D2 with a higher band
        ("E2", D("2023-01-01"), D("2024-03-01"), "D1", "J1"),  # leaves
        ("E9", D("2024-02-01"), None, None, "J1"),  # joins, without history or department
    ]
    staff = spark.createDataFrame(rows, "employee_id string, hire_date date, exit_date date, dept_id string, job_id string")
    bands = spark.createDataFrame([("J1", 100.0), ("J2", 120.0)], "job_id string, band_midpoint double")
    got = organisation.workforce_movement(staff, history, bands, F.lit(D("2023-12-01")), F.lit(D("2024-05-01"))).collect()
    q = D("2024-01-01")
    assert {tuple(r) for r in got} == {
        (q, "D1", 2, 0, 0, 1, 1, 0, 0),
        (q, "D2", 0, 0, 1, 0, 0, 1, 1),
        (q, "__NO_DEPT__", 0, 1, 0, 0, 0, 1, 0),
    }


def test_rollup_counts_all_levels_and_ends_in_loops(spark):
    rows = [
        ("A", "B", None), ("B", "C", None), ("C", None, None), ("A", "B", None),
        ("D", "B", D("2024-01-01")),  # has left
        ("X", "Y", None), ("Y", "X", None), ("Z", "Z", None), ("W", "gone", None),
    ]
    staff = spark.createDataFrame(rows, "employee_id string, manager_id string, exit_date date")
    got = {tuple(r) for r in organisation.org_rollup(staff).collect()}
    assert got == {("B", 1, 1, 1, False), ("C", 1, 2, 2, False), ("X", 1, 1, 1, True), ("Y", 1, 1, 1, True), ("gone", 1, 1, 1, False)}
    assert organisation.org_rollup(staff.limit(0)).count() == 0


def test_rollup_stores_no_more_rows_than_a_long_chain_has_people(spark, monkeypatch):
    stored = []

    def keep(spark, df, purpose):
        kept = checkpoint(spark, df, purpose)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(organisation, "checkpoint", keep)
    chain = [(f"E{i:03d}", f"E{i + 1:03d}", None) for i in range(200)]
    staff = spark.createDataFrame(chain, "employee_id string, manager_id string, exit_date date")
    got = {tuple(r) for r in organisation.org_rollup(staff).collect()}
    assert got == {(f"E{i:03d}", 1, i, i, False) for i in range(1, 201)}
    assert max(stored) <= 201


def test_rollup_counts_nobody_twice_above_several_managers(spark):
    rows = [("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("D", "E"), ("F", "A"), ("G", "F"), ("E", "H"), ("H", "E"), ("K", "H")]
    staff = spark.createDataFrame([(*r, None) for r in rows], "employee_id string, manager_id string, exit_date date")
    got = {tuple(r) for r in organisation.org_rollup(staff).collect()}
    assert got == {
        ("F", 1, 1, 1, False), ("A", 1, 2, 2, False), ("B", 1, 3, 3, False), ("C", 1, 3, 3, False), ("D", 2, 5, 4, False),
        ("E", 2, 8, 5, True), ("H", 2, 8, 6, True),
    }


def test_heatmap_groups_unknown_levels(spark):
    staff = [("E1", "D1", "J1", None), ("E2", "D1", "J1", None), ("E3", None, "J7", None), ("E4", "D1", "J1", D("2024-01-01"))]
    staff = spark.createDataFrame(staff, "employee_id string, dept_id string, job_id string, exit_date date")
    pay = [("P1", "E1", D("2023-01-01"), 1.0, 0.9), ("P2", "E1", D("2024-01-01"), 1.0, None), ("P3", "E2", D("2023-01-01"), 1.0, 1.1)]
    pay = spark.createDataFrame(pay, "comp_id string, employee_id string, effective_date date, salary double, compa_ratio double")
    bands = spark.createDataFrame([("J1", "IC1")], "job_id string, job_level string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in organisation.compa_ratio_heatmap(staff, pay, bands).collect()}
    assert got == {("D1", "IC1"): (2, 2, pytest.approx(1.0), 0.5), (None, None): (1, 0, None, None)}


# names made up for the test: blanks, quotes, commas, line breaks and accents must survive
NAMES = [" Ann ", 'Jo "J" Ray', "Lee, Kim", "Two\nLines", "Back\\slash\r\n", "Zoë", "\"", " "]
