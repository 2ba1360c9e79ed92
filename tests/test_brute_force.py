"""Queries without a reference statement, checked against direct Python computations over the same
rows read with DuckDB."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from hrforge import jobs
from hrforge.plans.validation import COMPA_BINS, COMPA_HI, COMPA_LO, ENPS_SHAPE, RATING_SHAPE, compa_shape


def rows(folder, sql):
    con = duckdb.connect()
    for t in ["employees", "compensation", "jobs", "performance_ratings", "survey_responses"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def js(p, q):
    p = [x + 1e-10 for x in p]
    q = [x + 1e-10 for x in q]
    sp, sq = sum(p), sum(q)
    p = [x / sp for x in p]
    q = [x / sq for x in q]
    m = [(a + b) / 2 for a, b in zip(p, q)]

    def kl(a, b):
        return sum(x * math.log(x / y) for x, y in zip(a, b))

    return math.sqrt((kl(p, m) + kl(q, m)) / 2)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_salary_roll_matches_sequential_python(spark, data_root, sample):
    folder = str(data_root / sample)
    got = {(r["employee_id"], r["step"]): r["rolled_salary"] for r in jobs.salary_roll(spark, folder).collect()}
    pay = rows(folder, "SELECT DISTINCT * FROM compensation WHERE effective_date IS NOT NULL AND salary > 0")
    emp = rows(folder, "SELECT DISTINCT employee_id, job_id FROM employees")
    mid = dict(rows(folder, "SELECT job_id, max(band_midpoint) FROM jobs GROUP BY 1"))
    emp_mid = defaultdict(lambda: None)
    for eid, job in emp:
        m = mid.get(job)
        if m is not None:
            emp_mid[eid] = max(m, emp_mid[eid] or m)
    by_emp = defaultdict(list)
    for comp_id, eid, eff, salary, cur, band, ratio in pay:
        by_emp[eid].append((eff, comp_id, salary, ratio))
    want = {}
    for eid, recs in by_emp.items():
        recs.sort()
        m = emp_mid[eid]
        cur = None if m is None or recs[0][3] is None else math.floor(m * recs[0][3] / 100.0 + 0.5) * 100.0
        want[(eid, 0)] = cur
        for i in range(1, len(recs)):
            raise_pct = recs[i][2] / recs[i - 1][2] - 1.0
            cur = None if cur is None else math.floor(cur * (1.0 + raise_pct) / 100.0 + 0.5) * 100.0
            want[(eid, i)] = cur
    assert got.keys() == want.keys()
    bad = [k for k in want if (got[k] is None) != (want[k] is None) or (want[k] is not None and got[k] != want[k])]
    assert not bad, [(k, got[k], want[k]) for k in bad[:5]]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_distribution_checks_match_python(spark, data_root, sample):
    folder = str(data_root / sample)
    got = {r["check"]: r["distance"] for r in jobs.distribution_checks(spark, folder).collect()}
    ratings = rows(folder, "SELECT DISTINCT * FROM performance_ratings")
    counts = defaultdict(Counter)
    for rid, eid, d, cyc, rating, flag in ratings:
        if rating is not None:
            counts[eid][rating] += 1
    modes = [min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for c in counts.values()]
    p = [sum(1 for m in modes if m == r) / len(modes) for r in range(1, 6)]
    assert got["modal_rating"] == pytest.approx(js(p, RATING_SHAPE), abs=1e-9)

    scores = [r[0] for r in rows(folder, "SELECT enps_score FROM (SELECT DISTINCT * FROM survey_responses) WHERE enps_score IS NOT NULL")]
    p = [sum(1 for s in scores if s == v) / len(scores) for v in range(0, 11)]
    assert got["enps_score"] == pytest.approx(js(p, ENPS_SHAPE), abs=1e-9)

    latest = rows(folder, """SELECT compa_ratio FROM (SELECT employee_id, compa_ratio, row_number() OVER (PARTITION BY employee_id
                  ORDER BY effective_date DESC, comp_id DESC) rn FROM (SELECT DISTINCT * FROM compensation)
                  WHERE effective_date IS NOT NULL AND compa_ratio IS NOT NULL) WHERE rn = 1""")
    from decimal import Decimal

    def bin_of(v):
        x = min(max(Decimal(repr(v)), Decimal("0.7")), Decimal("1.4"))
        return min(int((x - Decimal("0.7")) / Decimal("0.07")) + 1, COMPA_BINS)

    bins = [bin_of(v) for (v,) in latest]
    p = [sum(1 for b in bins if b == i) / len(bins) for i in range(1, COMPA_BINS + 1)]
    assert got["compa_ratio"] == pytest.approx(js(p, compa_shape()), abs=1e-9)
    assert COMPA_LO < COMPA_HI


def test_statistical_validation_agrees_with_its_layers(spark, data_root):
    folder = str(data_root / "sf0.01")
    layers = {r["layer"]: (r["passed"], r["failures"]) for r in jobs.statistical_validation(spark, folder).collect()}
    grades = [r for r in jobs.benchmark_grades(spark, folder).collect() if r["verdict"] != "INFO"]
    assert layers["scalars"] == (all(r["passed"] for r in grades), sum(not r["passed"] for r in grades))
    keys = jobs.foreign_key_integrity(spark, folder).collect()
    assert layers["keys"] == (all(r["passed"] for r in keys), sum(not r["passed"] for r in keys))
    failing_layers = sum(not v[0] for k, v in layers.items() if k != "overall")
    assert layers["overall"] == (failing_layers == 0, failing_layers)
