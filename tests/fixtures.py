"""Small hand-built raw tables, written as Parquet under a scratch folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hrforge.sources.schemas import RAW_SCHEMAS, RAW_TABLES

D = dt.date.fromisoformat


def write_raw(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write every raw table (missing ones empty) under its declared schema."""
    for name in RAW_TABLES:
        schema = RAW_SCHEMAS[name]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder


def employee(eid: str, hire: str, exit_: str | None = None, exit_type: str | None = None, **kw) -> dict:
    row = dict(
        employee_id=eid, first_name="Ann", last_name="Lee", email=f"{eid.lower()}@example.test",
        birth_date=D("1990-01-01"), age_at_hire=30, hire_date=D(hire) if hire else None, job_id="J1",
        gender="F", dept_id="D1", location_id="L1", manager_id=None, perf_tier=3, compa_ratio=1.0,
        exit_date=D(exit_) if exit_ else None, exit_type=exit_type,
    )
    row.update(kw)
    return row


def event(evid: str, eid: str, date: str | None, etype: str | None, regrettable: bool | None = False, recorded: str | None = None) -> dict:
    rec = dt.datetime.fromisoformat(recorded) if recorded else (dt.datetime.combine(D(date), dt.time(12)) if date else dt.datetime(2024, 1, 1))
    return dict(event_id=evid, employee_id=eid, event_date=D(date) if date else None, event_type=etype,
                is_regrettable=regrettable, recorded_at=rec)


JOBS = [dict(job_id="J1", job_title="Analyst", job_level="IC1", job_family="Data", is_critical_role=False,
             skill_scarcity_tier="STANDARD", band_midpoint=75000)]
DEPARTMENTS = [dict(dept_id="D1", dept_name="Data")]
LOCATIONS = [dict(location_id="L1", location_name="Main", location_type="OFFICE", region="East")]

# Six employees of one department and job; E4 was hired before the window and has no hire event.
SIX = [
    employee("E1", "2024-01-31"),
    employee("E2", "2024-01-01", "2024-03-01", "term_voluntary"),
    employee("E3", "2024-03-01", "2025-03-01", "term_voluntary"),
    employee("E4", "2023-06-15", "2025-03-02", "term_voluntary"),
    employee("E5", "2024-02-10", "2024-02-20", "term_involuntary"),
    employee("E6", "2024-02-01", "2024-09-15", "term_involuntary"),
]
SIX_EVENTS = [
    event("V1", "E1", "2024-01-31", "hire"),
    event("V2", "E2", "2024-01-01", "hire"),
    event("V3", "E2", "2024-03-01", "term_voluntary", True),
    event("V4", "E3", "2024-03-01", "hire"),
    event("V5", "E3", "2025-03-01", "term_voluntary", False),
    event("V6", "E4", "2025-03-02", "term_voluntary", False),
    event("V7", "E5", "2024-02-10", "hire"),
    event("V8", "E5", "2024-02-20", "term_involuntary"),
    event("V9", "E6", "2024-02-01", "hire"),
    event("V10", "E6", "2024-09-15", "term_involuntary"),
]
