"""Results do not depend on how many shuffle partitions the session uses (floating sums may differ
in the last digits, since their order changes)."""

import pytest

from hrforge import jobs
from tests.helpers import diff, rows_of, same_rows


@pytest.mark.parametrize("name", ["workforce_overview", "attrition_features", "kaplan_meier", "regrettable_calibration", "spearman_checks"])
def test_same_rows_under_other_partition_counts(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows_of(getattr(jobs, name)(spark, folder)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_rows(results[0], results[1]), diff(results[0], results[1])
