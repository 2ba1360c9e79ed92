"""Type 2 history rules over several loads, restartability and the snapshot run."""

import datetime as dt

from hrforge.operators.scd2 import open_end
from hrforge.plans.history import HistoryStore, employee_history, snapshot_run
from hrforge.sources.schemas import RAW_SCHEMAS

T = dt.datetime


def extract(at, eid="E1", manager=None, email="a@example.test", dept="D1", job="J1"):
    return (at, eid, "Ann", "Lee", email, dt.date(2020, 1, 1), "F", dt.date(1990, 1, 1), 30, job, dept, manager, "L1")


def updates(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["employee_updates"])


def test_five_rules_over_loads(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/h")
    loads = [
        [extract(T(2024, 1, 1, 2))],                                # new key, NULL manager
        [extract(T(2024, 2, 1, 2))],                                # repeat: no change
        [extract(T(2024, 3, 1, 2), manager="M9")],                  # tracked change
        [extract(T(2024, 4, 1, 2), manager="M9", email="b@example.test")],  # untracked change
        [],                                                         # key omitted
    ]
    sizes, rows = [], []
    for i, load in enumerate(loads):
        rows += load
        h = employee_history(store, updates(spark, rows)) if rows else None
        got = h.collect()
        sizes.append(len(got))
        assert sum(1 for r in got if r["valid_to"] == T(9999, 12, 31)) == 1
    assert sizes == [1, 1, 2, 2, 2]
    final = sorted(store.read().collect(), key=lambda r: r["valid_from"])
    assert final[0]["manager_id_safe"] == "__NO_MGR__" and final[0]["valid_to"] == T(2024, 3, 1, 2)
    assert final[1]["manager_id_safe"] == "M9" and final[1]["email"] == "a@example.test"


def test_all_loads_at_once_equal_one_by_one(spark, scratch):
    rows = [
        extract(T(2024, 1, 1, 2)), extract(T(2024, 1, 1, 2), eid="E2", dept=None),
        extract(T(2024, 2, 1, 2), dept="D2"), extract(T(2024, 2, 1, 2), eid="E2", dept=None),
        extract(T(2024, 3, 1, 2), dept="D1"), extract(T(2024, 3, 1, 2), eid="E2", dept="D3"),
        extract(T(2024, 4, 1, 2), job=None), extract(T(2024, 4, 1, 2), job=None),
    ]
    once = HistoryStore(spark, f"{scratch}/once")
    employee_history(once, updates(spark, rows))
    steps = HistoryStore(spark, f"{scratch}/steps")
    for k in range(2, len(rows) + 1, 2):
        employee_history(steps, updates(spark, rows[:k]))
    def key(r):
        return (r["employee_id"], r["valid_from"])

    assert sorted(once.read().collect(), key=key) == sorted(steps.read().collect(), key=key)
    assert once.head()["version"] == 1 and steps.head()["version"] == 4


def test_conflicting_rows_in_one_load_are_skipped(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/h")
    rows = [extract(T(2024, 1, 1, 2)), extract(T(2024, 2, 1, 2), manager="A"), extract(T(2024, 2, 1, 2), manager="B")]
    got = employee_history(store, updates(spark, rows)).collect()
    assert len(got) == 1 and got[0]["manager_id_safe"] == "__NO_MGR__"
    assert store.skipped().count() == 1


def test_rerun_adds_nothing_and_windows_meet(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/h")
    rows = [extract(T(2024, m, 1, 2), dept=f"D{m % 2}") for m in range(1, 7)]
    first = sorted(employee_history(store, updates(spark, rows)).collect(), key=lambda r: r["valid_from"])
    again = sorted(employee_history(store, updates(spark, rows)).collect(), key=lambda r: r["valid_from"])
    assert first == again and store.head()["version"] == 1
    assert all(a["valid_to"] == b["valid_from"] for a, b in zip(first, first[1:]))


def test_snapshot_run_is_idempotent(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/h")
    employee_history(store, updates(spark, [extract(T(2024, 1, 1, 2))]))
    emp = spark.createDataFrame(
        [("E1", "Ann", "Lee", "a@example.test", dt.date(1990, 1, 1), 30, dt.date(2020, 1, 1), "J1", "F", "D7", "L1", None, 3, 1.0, None, None),
         ("E3", "Bo", "Ng", "b@example.test", dt.date(1991, 1, 1), 31, dt.date(2021, 1, 1), "J1", "M", None, "L1", None, 3, 1.0, None, None)],
        RAW_SCHEMAS["employees"],
    )
    first = snapshot_run(store, emp).collect()
    second = snapshot_run(store, emp).collect()
    def key(r):
        return (r["employee_id"], r["valid_from"])

    assert sorted(first, key=key) == sorted(second, key=key) and len(first) == 3
    opened = {r["employee_id"]: r["dept_id_safe"] for r in first if r["valid_to"] == T(9999, 12, 31)}
    assert opened == {"E1": "D7", "E3": "__NO_DEPT__"}
    assert spark.range(1).select(open_end().alias("t")).first()["t"] == T(9999, 12, 31)


def test_loads_in_any_order_give_the_same_history(spark, scratch):
    # Invented extracts: E1 moves twice, E2 appears only in the extract that arrives last.
    first, second, third = T(2024, 1, 1, 2), T(2024, 2, 1, 2), T(2024, 3, 1, 2)
    rows = [extract(first), extract(second, dept="D2"), extract(second, eid="E2", dept="D9"), extract(third)]
    frame = updates(spark, rows)
    at_once = employee_history(HistoryStore(spark, f"{scratch}/once"), frame)
    store = HistoryStore(spark, f"{scratch}/late")
    for at in (third, first, second, second):
        late = employee_history(store, updates(spark, [r for r in rows if r[0] == at]))
    assert sorted(map(str, late.collect())) == sorted(map(str, at_once.collect()))
    assert late.count() == 4


def test_a_load_writes_open_versions_and_its_changes_only(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/h")
    rows = [extract(T(2024, m, 1, 2), eid=f"E{i}", dept=f"D{m}") for m in range(1, 6) for i in range(4)]
    employee_history(store, updates(spark, rows))
    after = employee_history(store, updates(spark, [extract(T(2024, 7, 1, 2), eid="E0", dept="D7")]))
    assert after.count() == 21 and spark.read.parquet(store.head()["path"]).count() == 5


def test_snapshot_skips_rows_that_differ_in_any_column(spark, scratch):
    # Invented employee rows: X is exported twice with another pay ratio, Y twice the same.
    base = dict.fromkeys(RAW_SCHEMAS["employees"].fieldNames())
    rows = [base | {"employee_id": k, "first_name": "A", "last_name": "B", "birth_date": dt.date(1990, 1, 1), "age_at_hire": 30, "compa_ratio": c}
            for k, c in (("X", 1.0), ("X", 1.1), ("Y", 1.0), ("Y", 1.0))]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], RAW_SCHEMAS["employees"])
    out = snapshot_run(HistoryStore(spark, f"{scratch}/s"), frame)
    assert [r["employee_id"] for r in out.collect()] == ["Y"]
