"""Reruns of the feature jobs, the parity gate and the time split of the retention model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hrforge import jobs
from hrforge.functions.dates import snapshot_anchor
from hrforge.plans import model
from tests.fixtures import JOBS, D, employee, write_raw


def test_parity_gate_names_differing_metrics(spark, scratch):
    write_raw(spark, scratch, employees=[employee("E1", "2021-01-01"), employee("E2", "2022-01-01")], jobs=JOBS)
    build = jobs.attrition_features(spark, scratch)
    jobs.require_feature_parity(build, build)
    with pytest.raises(ValueError, match="row_count"):
        jobs.require_feature_parity(build, build.where("employee_id = 'E1'"))


def test_no_training_label_reaches_into_the_evaluation(spark):
    days = spark.range(13).select(F.add_months(F.lit(D("2022-01-01")), (3 * F.col("id")).cast("int")).alias("snapshot_date"))
    train, test = model.split_by_time(days, D("2022-10-01"), D("2024-10-01"))
    assert train.agg(F.max("snapshot_date")).first()[0] == D("2022-10-01")
    assert test.agg(F.min("snapshot_date")).first()[0] == D("2023-10-01")


def test_default_snapshot_is_a_year_back(spark, scratch):
    assert snapshot_anchor(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28) and snapshot_anchor(dt.date(2024, 1, 31), 2) == dt.date(2023, 11, 30)
    folder = write_raw(spark, f"{scratch}/raw", employees=[employee("E1", "2020-01-01")], jobs=JOBS)
    assert [r["snapshot_date"] for r in jobs.attrition_features(spark, folder, snapshot=None).collect()] == [snapshot_anchor()]
