"""Type 2 employee history from the monthly extracts of the employee record, snapshot runs against the
current employees table, and headcount by the organisation in force at each month start.

The history lives in a versioned store: every application of loads writes a new folder with the record
versions that it closed and those that are open now, and then a small commit record naming it. Versions closed
earlier stay where they are, so a load costs as much as the open versions and its changes, not the whole
history. Readers take what the newest commit names; nothing is overwritten while it is read, and a run
that stops before its commit leaves the store as it was. Applied loads stay stored beside their version; a
load that arrives after later ones is merged in its place by replaying the loads of the employees it holds,
which writes the history anew.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hrforge.functions import dates
from hrforge.functions.codes import NO_DEPT, NO_LOC, NO_MGR
from hrforge.operators.scd2 import apply_loads, load_groups, open_end
from hrforge.operators.stock import monthly_stock

KEY = "employee_id"
TRACKED = ["job_id", "dept_id_safe", "manager_id_safe", "location_id_safe"]
HISTORY_COLUMNS = [
    "first_name", "last_name", "email", "hire_date", "gender", "birth_date", "age_at_hire",
    "job_id", "dept_id_safe", "manager_id_safe", "location_id_safe",
]
OUTPUT_COLUMNS = [KEY, *HISTORY_COLUMNS, "valid_from", "valid_to"]
SNAPSHOT_RUN_AT = dt.datetime(2026, 1, 1, 0, 0, 0)


def load_rows(records: DataFrame, at: str | None = "extracted_at", at_value: dt.datetime | None = None) -> DataFrame:
    """Map employee records to history rows with sentinel-filled ``*_safe`` columns and a load time
    ``at`` (taken from a column, or one fixed instant in UTC for a snapshot run). ``record`` is a digest
    of the whole record, by which records that differ in any column conflict."""
    whole = F.xxhash64(*[F.struct(F.col(c), F.col(c).isNull()) for c in records.columns])
    at_col = F.col(at) if at_value is None else F.timestamp_seconds(
        F.lit(int(at_value.replace(tzinfo=dt.timezone.utc).timestamp()))
    )
    return records.select(
        KEY, "first_name", "last_name", "email", "hire_date", "gender", "birth_date", "age_at_hire", "job_id",
        F.coalesce("dept_id", F.lit(NO_DEPT)).alias("dept_id_safe"),
        F.coalesce("manager_id", F.lit(NO_MGR)).alias("manager_id_safe"),
        F.coalesce("location_id", F.lit(NO_LOC)).alias("location_id_safe"),
        at_col.alias("at"),
        whole.alias("record"),
    )


COMMIT = "version long, base long, path string, closed long, last_at timestamp, loads long, skipped long"


class HistoryStore:
    """Versioned Type 2 history below ``root``: ``versions/<id>`` folders and ``commits`` records. The history
    after a commit is the open part of its version and the closed parts from version ``base`` on."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[Row]:
        """The commit records, oldest first: one small row for each application."""
        try:
            found = self.spark.read.schema(COMMIT).option("recursiveFileLookup", "true").json(f"{self.root}/commits")
        except AnalysisException:
            return []
        return found.orderBy("version").collect()

    def head(self) -> Row | None:
        """The newest commit record, or None for an empty store."""
        return next(reversed(self._commits()), None)

    def _part(self, paths: list[str]) -> DataFrame:
        empty = self._empty()
        return self.spark.read.schema(empty.schema).parquet(*paths) if paths else empty

    def read(self) -> DataFrame | None:
        commits = self._commits()
        if not commits:
            return None
        closed = [f"{c['path']}/is_open=false" for c in commits if c["version"] >= commits[-1]["base"] and c["closed"]]
        return self._part([*closed, f"{commits[-1]['path']}/is_open=true"])

    def skipped(self) -> DataFrame | None:
        head = self.head()
        return None if head is None else self.spark.read.parquet(f"{head['path']}_skipped")

    def apply(self, rows: DataFrame) -> DataFrame:
        """Apply every load in ``rows`` that is not in the store yet, write what it changes as a new version
        and commit it. Loads may come in any order; rerunning with the same rows adds nothing.

        The pending loads are grouped once per (key, load) and written beside the version; the history,
        the skipped keys, the commit record and later replays all read that copy."""
        commits = self._commits()
        head = commits[-1] if commits else None
        applied = self.spark.read.parquet(*[f"{c['path']}_loads" for c in commits]) if commits else None
        pending = rows if applied is None else rows.join(applied.select("at").distinct(), "at", "left_anti")
        version = 1 if head is None else head["version"] + 1
        path = f"{self.root}/versions/v{version:06d}-{uuid.uuid4().hex}"
        load_groups(pending, KEY, "at").write.mode("errorifexists").parquet(f"{path}_loads")
        groups = self.spark.read.parquet(f"{path}_loads")
        stats = groups.agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count_distinct("at").alias("loads"),
            F.count_if(~F.col("_same")).alias("skipped"),
        ).first()
        if stats["last_at"] is None:
            return self.read() if head is not None else self._empty()
        last_at = stats["last_at"] if head is None else max(stats["last_at"], head["last_at"])
        in_order = head is None or stats["first_at"] > head["last_at"]
        if in_order:
            opened = self._part([f"{head['path']}/is_open=true"]) if head else None
            versions = apply_loads(groups.filter("_same"), KEY, "at", TRACKED, HISTORY_COLUMNS, opened)
        else:
            keys = groups.select(KEY).distinct()
            replayed = applied.unionByName(groups).filter("_same").join(keys, KEY, "left_semi")
            versions = self.read().join(keys, KEY, "left_anti").unionByName(
                apply_loads(replayed, KEY, "at", TRACKED, HISTORY_COLUMNS)
            )
        versions = versions.select(*OUTPUT_COLUMNS, (F.col("valid_to") == open_end()).alias("is_open"))
        versions.write.mode("errorifexists").partitionBy("is_open").parquet(path)
        groups.filter(~F.col("_same")).select(KEY, "at").write.mode("errorifexists").parquet(f"{path}_skipped")
        closed = self.spark.read.schema(f"{KEY} string, is_open boolean").parquet(path).where("NOT is_open").count()
        base = head["base"] if head and in_order else version
        record = self.spark.createDataFrame([(version, base, path, closed, last_at, stats["loads"], stats["skipped"])], COMMIT)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/v{version:06d}")
        return self.read()

    def _empty(self) -> DataFrame:
        schema = "employee_id string, first_name string, last_name string, email string, hire_date date, " \
                 "gender string, birth_date date, age_at_hire bigint, job_id string, dept_id_safe string, " \
                 "manager_id_safe string, location_id_safe string, valid_from timestamp, valid_to timestamp"
        return self.spark.createDataFrame([], schema)


def employee_history(store: HistoryStore, employee_updates: DataFrame) -> DataFrame:
    """Apply the monthly extracts, each distinct ``extracted_at`` one load, to the store."""
    return store.apply(load_rows(employee_updates.distinct()))


def snapshot_run(store: HistoryStore, employees: DataFrame, at: dt.datetime = SNAPSHOT_RUN_AT) -> DataFrame:
    """Merge the current employees table into the history as one more load at ``at``."""
    return store.apply(load_rows(employees.distinct(), at=None, at_value=at))


def _ceil_date(ts):
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.when(dates.midnight_utc(day) == ts, day).otherwise(F.date_add(day, 1))


def version_months(history: DataFrame, first_month, last_month, attribute: str = "dept_id_safe") -> DataFrame:
    """(employee_id, month_start, attribute) for each window month start whose midnight UTC falls in
    a version's ``[valid_from, valid_to)``."""
    lo = F.greatest(dates.next_month_start(_ceil_date(F.col("valid_from"))), first_month)
    hi_excl = dates.next_month_start(_ceil_date(F.col("valid_to")))
    hi = F.least(F.add_months(hi_excl, -1), last_month)
    return history.select(
        KEY, F.explode(dates.month_starts_between(lo, hi)).alias("month_start"), attribute
    )


def headcount_by_history(
    employees: DataFrame, history: DataFrame, first_month, last_month, attribute: str = "dept_id_safe"
) -> DataFrame:
    """Monthly headcount per value of a history ``attribute`` (department by default, or location)
    in force at each month start according to the history; no version covering the month gives
    NULL.

    Each employment period is cut along the employee's versions, and the pieces are counted by where they start
    and end. A period counts under NULL as a whole, and its pieces are taken away there again."""
    spells = employees.select(KEY, "hire_date", "exit_date")
    until = F.when(F.col("valid_to") < open_end(), _ceil_date(F.col("valid_to")))
    versions = history.select(KEY, _ceil_date(F.col("valid_from")).alias("_from"), until.alias("_until"), attribute)
    start, end = F.greatest("hire_date", "_from").alias("start"), F.least("exit_date", "_until").alias("end")
    pieces = spells.join(versions, KEY).where("hire_date IS NOT NULL").select(start, end, attribute)
    pieces = pieces.where("end IS NULL OR start < end")
    nobody = F.lit(None).cast(history.schema[attribute].dataType).alias(attribute)
    times = F.explode(F.array(F.struct(F.col(attribute), F.lit(1).alias("times")), F.struct(nobody, F.lit(-1).alias("times")))).alias("t")
    whole = spells.select(F.col("hire_date").alias("start"), F.col("exit_date").alias("end"), nobody, F.lit(1).alias("times"))
    counted = whole.union(pieces.select("start", "end", times).select("start", "end", f"t.{attribute}", "t.times"))
    return monthly_stock(counted, "start", "end", first_month, last_month, [attribute], weight="times")
