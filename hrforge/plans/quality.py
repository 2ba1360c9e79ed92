"""Data quality of the raw HR tables: the declared source tests, foreign-key integrity, timeline
invariants of the event log and stored codes that disagree with their defining rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrforge.functions.codes import enps_category, pay_band, potential_flag
from hrforge.operators.checks import Test, run_tests, violations_by_check
from hrforge.operators.joins import lookup_join, orphans
from hrforge.sources.raw import RawTables
from hrforge.sources.schemas import MODEL_TABLES, RAW_SCHEMAS

MIN_AGE = 18
MIN_AGE_DAYS = 6574  # floor(18 x 365.25)

# Accepted values of the coded columns.
GENDERS = ["M", "F", "NB"]
EVENT_TYPES = ["hire", "terminate", "promote", "dept_change", "mgr_change", "comp_change", "term_voluntary", "term_involuntary"]
REVIEW_CYCLES = ["MID", "YEAR_END"]
POTENTIAL_FLAGS = ["LOW", "MID", "HIGH"]
RESPONSE_CATEGORIES = ["PROMOTER", "PASSIVE", "DETRACTOR"]
AGE_AT_HIRE_RANGE = (18, 70)

FOREIGN_KEYS = [
    ("workforce_events", "employee_id", "employees", "employee_id"),
    ("compensation", "employee_id", "employees", "employee_id"),
    ("performance_ratings", "employee_id", "employees", "employee_id"),
    ("survey_responses", "employee_id", "employees", "employee_id"),
    ("succession_plan", "employee_id", "employees", "employee_id"),
    ("employees", "dept_id", "departments", "dept_id"),
    ("employees", "job_id", "jobs", "job_id"),
    ("employees", "location_id", "locations", "location_id"),
    ("employees", "manager_id", "employees", "employee_id"),
]


def source_test_list() -> list[Test]:
    """The declared tests on the raw tables."""
    tests: list[Test] = []
    for table in MODEL_TABLES:
        tests.append(Test(table, RAW_SCHEMAS[table].fieldNames()[0], "not_null"))
    for table in MODEL_TABLES:
        if table != "employees" and "employee_id" in RAW_SCHEMAS[table].fieldNames():
            tests.append(Test(table, "employee_id", "not_null"))
    for col in ["hire_date", "job_id", "gender", "birth_date", "age_at_hire"]:
        tests.append(Test("employees", col, "not_null"))
    tests += [
        Test("workforce_events", "event_date", "not_null"),
        Test("workforce_events", "event_type", "not_null"),
        Test("compensation", "effective_date", "not_null"),
        Test("performance_ratings", "review_date", "not_null"),
        Test("survey_responses", "survey_date", "not_null"),
    ]
    for table in MODEL_TABLES:
        tests.append(Test(table, RAW_SCHEMAS[table].fieldNames()[0], "unique"))
    tests += [
        Test("employees", "gender", "accepted_values", GENDERS),
        Test("workforce_events", "event_type", "accepted_values", EVENT_TYPES),
        Test("performance_ratings", "review_cycle", "accepted_values", REVIEW_CYCLES),
        Test("performance_ratings", "potential_flag", "accepted_values", POTENTIAL_FLAGS),
        Test("survey_responses", "response_category", "accepted_values", RESPONSE_CATEGORIES),
        Test("employees", "job_id", "relationships", ("jobs", "job_id")),
        Test("employees", "dept_id", "relationships", ("departments", "dept_id")),
        Test("employees", "location_id", "relationships", ("locations", "location_id")),
    ]
    for table in ["workforce_events", "compensation", "performance_ratings", "survey_responses", "succession_plan"]:
        tests.append(Test(table, "employee_id", "relationships", ("employees", "employee_id")))
    tests.append(Test("employees", "age_at_hire", "accepted_range", AGE_AT_HIRE_RANGE))
    return tests


def source_tests(raw: RawTables) -> DataFrame:
    """All declared source tests over the raw rows as loaded (repeats kept)."""
    return run_tests({t: raw.table(t) for t in MODEL_TABLES}, source_test_list())


def orphan_keys(raw: RawTables) -> DataFrame:
    """(check, key): the distinct orphans of every foreign key, which the check is named after.

    Parent and child keys meet in one aggregate that notes, in one bit for each foreign key, where a key is used,
    so every table is read once and no task holds more than its share of the keys."""
    parents = list(dict.fromkeys((parent, pk) for _, _, parent, pk in FOREIGN_KEYS))
    uses: dict[str, list[Column]] = {}

    def use(table: str, column: str, parent: tuple[str, str], bit: int) -> None:
        entry = F.struct(F.lit(parents.index(parent)).alias("parent"), F.col(column).alias("key"), F.lit(1 << bit).alias("used"))
        uses.setdefault(table, []).append(entry)

    for parent in parents:
        use(*parent, parent, 0)
    for i, (child, fk, parent, pk) in enumerate(FOREIGN_KEYS, 1):
        use(child, fk, (parent, pk), i)
    keys = reduce(DataFrame.union, [raw.table(table).select(F.inline(F.array(*entries))) for table, entries in uses.items()])
    found = keys.filter(F.col("key").isNotNull()).groupBy("parent", "key").agg(F.bit_or("used").alias("used"))
    names = [F.when(F.col("used").bitwiseAND(1 << i) != 0, f"{child}.{fk}") for i, (child, fk, _, _) in enumerate(FOREIGN_KEYS, 1)]
    return found.filter(F.col("used").bitwiseAND(1) == 0).select(F.explode(F.array_compact(F.array(*names))).alias("check"), "key")


def foreign_key_integrity(raw: RawTables, sample: int = 5) -> DataFrame:
    """Per relationship: distinct orphan keys, the smallest few of them and the verdict."""
    parents = {f"{child}.{fk}": f"{parent}.{pk}" for child, fk, parent, pk in FOREIGN_KEYS}
    parent = F.coalesce(*[F.when(F.col("check") == c, p) for c, p in parents.items()])
    return violations_by_check(orphan_keys(raw), list(parents), sample).select(
        F.col("check").alias("child"), parent.alias("parent"), F.col("violations").alias("orphan_count"), "sample_keys",
        (F.col("violations") == 0).alias("passed"),
    )


def events_before_hire(events: DataFrame, employees: DataFrame) -> DataFrame:
    ev = events.distinct().select("event_id", "employee_id", "event_type", "event_date")
    emp = employees.distinct().select("employee_id", "hire_date")
    j = ev.join(emp, "employee_id", "inner").filter(F.col("event_date") < F.col("hire_date"))
    return j.select(
        "event_id", "employee_id", "event_type", "event_date", "hire_date",
        F.datediff("hire_date", "event_date").cast("long").alias("days_before"),
    )


def same_day_events(events: DataFrame) -> DataFrame:
    """Employees with two or more distinct events on one date, with the sorted event types. Types are
    counted per (employee, date, type) first, so the list is built from a handful of counts."""
    ev = events.distinct().filter(F.col("event_date").isNotNull())
    per_type = ev.groupBy("employee_id", "event_date", "event_type").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_type.groupBy("employee_id", "event_date").agg(
        F.sum("_n").alias("event_count"),
        F.sort_array(F.collect_list(F.struct("event_type", "_n"))).alias("_types"),
    ).filter(F.col("event_count") >= 2)
    types = F.flatten(F.transform(
        F.filter("_types", lambda x: x["event_type"].isNotNull()),
        lambda x: F.array_repeat(x["event_type"], x["_n"].cast("int")),
    ))
    return agg.select("employee_id", "event_date", F.col("event_count").cast("long"), types.alias("event_types"))


def under_age_hires(employees: DataFrame, min_age: int = MIN_AGE) -> DataFrame:
    min_days = int(min_age * 365.25)
    emp = employees.distinct()
    gap = F.datediff("hire_date", "birth_date") < F.lit(min_days)
    age = F.col("age_at_hire") < F.lit(min_age)
    return emp.filter(age | F.coalesce(gap, F.lit(False))).select(
        "employee_id", "age_at_hire", "hire_date", "birth_date", age.alias("age_flag"), gap.alias("gap_flag")
    )


def timeline_checks(raw: RawTables, sample: int = 5) -> DataFrame:
    """Counts and smallest offending employee ids of the four timeline invariants."""
    checks = [
        ("events_before_hire", events_before_hire(raw.workforce_events, raw.employees)),
        ("same_day_events", same_day_events(raw.workforce_events)),
        ("orphan_events", orphans(raw.workforce_events, "employee_id", raw.employees, "employee_id").withColumnRenamed("key", "employee_id")),
        ("under_age_hires", under_age_hires(raw.employees)),
    ]
    found = reduce(DataFrame.union, [df.select(F.lit(name).alias("check"), F.col("employee_id").alias("key")) for name, df in checks])
    return violations_by_check(found, [name for name, _ in checks], sample).withColumn("passed", F.col("violations") == 0)


def derived_code_checks(raw: RawTables) -> DataFrame:
    """Stored codes that differ from their rule: survey category against score, potential flag
    against rating, pay band against the level of the employee's current job."""
    s = raw.survey_responses.distinct().select(
        F.lit("survey_responses").alias("source"), F.col("survey_id").alias("record_id"),
        F.col("response_category").alias("stored"), enps_category("enps_score").alias("expected"),
    )
    r = raw.performance_ratings.distinct().select(
        F.lit("performance_ratings").alias("source"), F.col("rating_id").alias("record_id"),
        F.col("potential_flag").alias("stored"), potential_flag("rating").alias("expected"),
    )
    emp = raw.employees.distinct().select("employee_id", "job_id")
    emp = lookup_join(emp, raw.jobs.distinct().select("job_id", "job_level"), "job_id", "left")
    pay = raw.compensation.distinct().select("comp_id", "employee_id", "pay_band_id").join(emp, "employee_id", "inner")
    p = pay.select(
        F.lit("compensation").alias("source"), F.col("comp_id").alias("record_id"),
        F.col("pay_band_id").alias("stored"), pay_band("job_level").alias("expected"),
    )
    out = s.unionByName(r).unionByName(p)
    return out.filter(F.col("stored").isNotNull() & F.col("expected").isNotNull() & (F.col("stored") != F.col("expected")))

