"""Streams equal their batch results and restart without double counting; raw loads refuse bad
tables and converge on reruns."""

import datetime as dt

from hrforge.plans.spells import regrettable_calibration
from hrforge.sources.load import raw_load
from hrforge.sources.raw import read_table
from hrforge.sources.schemas import RAW_SCHEMAS
from hrforge.streaming import signals
from tests.fixtures import event, write_raw

# Invented events, some recorded long after they happened and one sent twice.
EVENTS = [
    event("A1", "E1", "2024-01-05", "hire", recorded="2024-01-06 08:00:00"),
    event("A2", "E2", "2024-01-20", "term_voluntary", recorded="2024-01-21 08:00:00"),
    event("A2", "E2", "2024-01-20", "term_voluntary", recorded="2024-01-21 08:00:00"),
    event("A3", "E3", "2024-02-03", "Hire", recorded="2024-02-04 08:00:00"),
    event("A4", "E4", None, "hire", recorded="2024-02-05 08:00:00"),
]
LATE = [
    event("B1", "E5", "2024-01-11", "term_involuntary", recorded="2024-09-30 08:00:00"),
    event("A2", "E2", "2024-01-20", "term_voluntary", recorded="2024-01-21 08:00:00"),
]


def flows(rows):
    return {r["month_start"]: (r["hire_count"], r["voluntary_term_count"], r["involuntary_term_count"]) for r in rows}


def test_event_flows_stream_late_rows_and_restart(spark, scratch):
    src = f"{scratch}/log"
    spark.createDataFrame([tuple(e.values()) for e in EVENTS], RAW_SCHEMAS["workforce_events"]).coalesce(1).write.parquet(f"{src}/part1")
    folder = f"{scratch}/landing"
    spark.read.parquet(f"{src}/part1").coalesce(1).write.parquet(f"{folder}/tmp1")
    import glob
    import shutil

    for i, f in enumerate(glob.glob(f"{folder}/tmp1/*.parquet")):
        shutil.copy(f, f"{folder}/workforce_events-{i}.parquet")
    state = f"{scratch}/state"
    first = flows(signals.run_event_flows(spark, folder, f"{state}/sink", f"{state}/ck").collect())
    assert first == {dt.date(2024, 1, 1): (1, 1, 0)}

    spark.createDataFrame([tuple(e.values()) for e in LATE], RAW_SCHEMAS["workforce_events"]).coalesce(1).write.parquet(f"{src}/part2")
    for i, f in enumerate(glob.glob(f"{src}/part2/*.parquet")):
        shutil.copy(f, f"{folder}/workforce_events-late-{i}.parquet")
    second = flows(signals.run_event_flows(spark, folder, f"{state}/sink", f"{state}/ck").collect())
    assert second == {dt.date(2024, 1, 1): (1, 1, 1)}
    again = flows(signals.run_event_flows(spark, folder, f"{state}/sink", f"{state}/ck").collect())
    assert again == second
    batch = flows(signals.event_flows(spark.read.parquet(*glob.glob(f"{folder}/*.parquet")).dropDuplicates(["event_id"])).collect())
    assert batch == second


def test_event_flows_stream_counts_files_in_any_order(spark, scratch):
    # Invented hires, one file a month, read one at a time with the newest first.
    for i, month in enumerate((11, 3, 7, 1)):
        row = event(f"C{month}", f"E{month}", f"2024-{month:02d}-05", "hire", recorded=f"2024-{month:02d}-06 08:00:00")
        frame = spark.createDataFrame([tuple(row.values())], RAW_SCHEMAS["workforce_events"])
        frame.coalesce(1).write.parquet(f"{scratch}/in/workforce_events-{i}.parquet")
    out = signals.run_event_flows(spark, f"{scratch}/in", f"{scratch}/s/sink", f"{scratch}/s/ck", files_per_batch=1)
    assert flows(out.collect()) == {dt.date(2024, m, 1): (1, 0, 0) for m in (1, 3, 7, 11)}


def test_survey_signals_stream_equals_batch(spark, scratch):
    # Invented responses; the kiosk-like account holds most of them and one response is re-sent.
    rows = [(f"S{i}", "K" if i % 4 else f"E{i}", dt.date(2024, 1, 1 + i % 20), i % 11,
             ["PROMOTER", "PASSIVE", "DETRACTOR", None][i % 4], 1.0 + i % 5, None if i % 7 == 0 else 2.5)
            for i in range(200)]
    rows.append(rows[5])
    folder = write_raw(spark, f"{scratch}/raw", survey_responses=[dict(zip(RAW_SCHEMAS["survey_responses"].fieldNames(), r)) for r in rows])
    streamed = signals.run_survey_signals(spark, folder, f"{scratch}/s/sink", f"{scratch}/s/ck")
    batch = signals.survey_signals(read_table(spark, folder, "survey_responses").distinct())
    key = sorted
    assert key(map(str, streamed.collect())) == key(map(str, batch.select(*streamed.columns).collect()))


def test_raw_load_refuses_null_required_and_reruns(spark, scratch):
    good = f"{scratch}/good"
    write_raw(spark, good, departments=[dict(dept_id="D1", dept_name="A")], jobs=[])
    wh = f"{scratch}/wh"
    first = {r["table_name"]: (r["loaded"], r["row_count"]) for r in raw_load(spark, good, wh).collect()}
    assert first["departments"] == (True, 1) and all(v[0] for v in first.values())
    bad = f"{scratch}/bad"
    write_raw(spark, bad, departments=[dict(dept_id=None, dept_name="B"), dict(dept_id="D2", dept_name="C")])
    second = {r["table_name"]: (r["loaded"], r["row_count"]) for r in raw_load(spark, bad, wh).collect()}
    assert second["departments"] == (False, 0)
    kept = spark.read.parquet(f"{wh}/raw/departments").collect()
    assert [(r["dept_id"], r["dept_name"]) for r in kept] == [("D1", "A")]
    third = {r["table_name"]: (r["loaded"], r["row_count"]) for r in raw_load(spark, bad, wh).collect()}
    assert third == second


def test_calibration_hits_target_with_fewest_flips(spark):
    rows = [(f"EVT_{i:04d}", "E", dt.date(2024, 1, 1), "term_voluntary", i % 2 == 0 if i % 9 else None, dt.datetime(2024, 1, 2))
            for i in range(257)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["workforce_events"])
    out = regrettable_calibration(df, buckets=16).collect()
    n = len(out)
    target = int(0.3 * n + 0.5)
    assert sum(r["calibrated"] for r in out) == target
    true_before = sum(bool(r["is_regrettable"]) for r in out)
    assert sum(r["flipped"] for r in out) == abs(true_before - target)
    import hashlib

    def h(x):
        return int(hashlib.md5(x.encode()).hexdigest()[:8], 16)

    flipped = sorted(r["event_id"] for r in out if r["flipped"])
    cands = sorted((h(r["event_id"]), r["event_id"]) for r in out if bool(r["is_regrettable"]) == (true_before > target))
    assert flipped == sorted(e for _, e in cands[: abs(true_before - target)])
