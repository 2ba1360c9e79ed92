"""Worked examples of the statistics operators, and brute-force comparisons on random input."""

import math
import random

import pytest
from pyspark.sql import functions as F

from hrforge.operators.checks import coverage, orphan_rows
from hrforge.operators.stats import average_ranks, fixed_bins, js_distance, kaplan_meier, spearman, with_value_buckets
from hrforge.operators.profile import compare_profiles
from hrforge.plans.validation import survival_summary


def test_js_distance_bounds(spark):
    p = spark.createDataFrame([(1, 0.5), (2, 0.5)], "bin long, p double")
    q = spark.createDataFrame([(1, 0.5), (2, 0.5)], "bin long, q double")
    assert js_distance(p, q).first()["distance"] == pytest.approx(0.0, abs=1e-6)
    p = spark.createDataFrame([(1, 1.0), (2, 0.0)], "bin long, p double")
    q = spark.createDataFrame([(1, 0.0), (2, 1.0)], "bin long, q double")
    assert js_distance(p, q).first()["distance"] == pytest.approx(0.832555, abs=1e-6)


def test_kaplan_meier_worked_example(spark):
    df = spark.createDataFrame([(1.0, True), (2.0, False), (3.0, True), (3.0, False), (4.0, True)], "t double, e boolean")
    curve = kaplan_meier(df, "t", "e").orderBy("t").collect()
    assert [r["survival"] for r in curve] == pytest.approx([0.8, 0.533333, 0.0], abs=1e-6)
    assert [r["at_risk"] for r in curve] == [5, 3, 1]
    summary = survival_summary(kaplan_meier(df, "t", "e").withColumnRenamed("t", "time_months")).first()
    assert summary["median_months"] == 4.0


def test_kaplan_meier_matches_direct_computation(spark):
    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 30)), rnd.random() < 0.6) for _ in range(300)]
    got = {r["t"]: r["survival"] for r in kaplan_meier(spark.createDataFrame(rows, "t double, e boolean"), "t", "e").collect()}
    s, want = 1.0, {}
    for t in sorted({t for t, e in rows if e}):
        n = sum(1 for u, _ in rows if u >= t)
        d = sum(1 for u, e in rows if u == t and e)
        s *= 1 - d / n
        want[t] = s
    assert got.keys() == want.keys()
    assert all(got[t] == pytest.approx(want[t]) for t in want)
    values = [want[t] for t in sorted(want)]
    assert all(a >= b for a, b in zip(values, values[1:]))


def test_spearman_worked_example(spark):
    df = spark.createDataFrame([(1, 1), (2, 3), (2, 2), (3, 4)], "x long, y long")
    row = spearman(df, "x", "y", min_rows=2).first()
    assert row["rho"] == pytest.approx(0.948683, abs=1e-6)
    assert spearman(df, "x", "y").first()["rho"] is None


def test_average_ranks_match_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.choice([0.5, 1.25, 2.0]) if rnd.random() < 0.3 else round(rnd.random() * 10, 2) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["v"]: r["r"] for r in average_ranks(df, "v", "r").collect()}
    srt = sorted(values)
    for v in set(values):
        first = srt.index(v) + 1
        last = len(srt) - srt[::-1].index(v)
        assert got[v] == pytest.approx((first + last) / 2)


def test_rank_buckets_stay_even_with_an_extreme_value(spark):
    values = spark.range(20_000).selectExpr("id / 7.0 AS v").union(spark.createDataFrame([(1e300,)], "v double"))
    sizes = [r["count"] for r in with_value_buckets(values, "v", "b").groupBy("b").count().collect()]
    assert max(sizes) < 60 and len(sizes) > 900


def test_relationship_test_counts_a_frequent_key_before_the_join(spark):
    child = spark.range(5000).selectExpr("if(id % 10 = 0, id, 7) AS fk")
    failing = orphan_rows(child, "fk", spark.range(100).selectExpr("id AS pk"), "pk")
    assert failing.first()["failing_rows"] == 490
    assert orphan_rows(child, "fk", spark.range(5000).selectExpr("id AS pk"), "pk").first()["failing_rows"] == 0


def test_fixed_bins_edges(spark):
    df = spark.createDataFrame([(0.7,), (0.77,), (0.84,), (1.33,), (1.4,), (2.0,), (0.1,), (None,)], "v double")
    got = [r["b"] for r in df.select(fixed_bins(F.col("v"), 0.7, 1.4, 10).alias("b")).collect()]
    assert got == [1, 2, 3, 10, 10, 10, 1, None]


def test_coverage_floor(spark):
    def run(values):
        return coverage(spark.createDataFrame([(v,) for v in values], "x double"), "x", 60.0).count()

    assert run([1.0, 1.0, 1.0, None, None]) == 0
    assert run([1.0, 1.0, None, None, None]) == 1
    assert coverage(spark.createDataFrame([], "x double"), "x", 60.0).count() == 0


def test_relative_parity_tolerance(spark):
    a = spark.createDataFrame([(1000.0,)], "m double")
    ok = compare_profiles(a, spark.createDataFrame([(1000.9,)], "m double"), [], [], ["m"]).first()["passed"]
    bad = compare_profiles(a, spark.createDataFrame([(1001.1,)], "m double"), [], [], ["m"]).first()["passed"]
    assert ok and not bad


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from hrforge.operators.joins import hot_keys, salted_join

    rnd = random.Random(2)
    big = [(("HOT" if rnd.random() < 0.35 else f"k{rnd.randint(0, 50)}") if rnd.random() > 0.02 else None, i) for i in range(3000)]
    small = [(f"k{i}", i) for i in range(40)] + [("HOT", -1), ("HOT", -2), ("k3", 99)]
    b = spark.createDataFrame(big, "k string, v long")
    s = spark.createDataFrame(small, "k string, w long")
    assert [r["k"] for r in hot_keys(b, "k", 0.1).collect()] == ["HOT"]
    for how in ["left", "inner"]:
        got = sorted(map(tuple, salted_join(b, s, "k", how, share=0.1, salts=8).select("k", "v", "w").collect()), key=str)
        want = sorted(map(tuple, b.join(s, "k", how).select("k", "v", "w").collect()), key=str)
        assert got == want
