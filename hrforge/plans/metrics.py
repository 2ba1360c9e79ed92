"""Dashboard measures computed from the marts: workforce KPIs, trend and breakdown, attrition KPIs and
decompositions, succession coverage, eNPS and survey participation by department and manager team
attrition.

Headcount is a stock: it is summed across groups within a month and averaged across the months of a
period (a window month without rows counts as zero), never summed over months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrforge.functions import dates
from hrforge.functions.codes import VOLUNTARY
from hrforge.operators.stock import active_months, monthly_stock

SNAPSHOT = dt.date(2024, 7, 1)


def _rate(num, den):
    return F.try_divide(num.cast("double"), den)


def workforce_trend(overview: DataFrame, months: DataFrame) -> DataFrame:
    """Company totals per window month; months without rows show zeros."""
    per_month = overview.groupBy("month_start").agg(
        F.sum("headcount").alias("headcount"), F.sum("hire_count").alias("hire_count"),
        F.sum("total_term_count").alias("total_term_count"), F.sum("net_change").alias("net_change"),
    )
    out = months.join(per_month, "month_start", "left")
    return out.select(
        "month_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["headcount", "hire_count", "total_term_count", "net_change"]],
    )


def _months_per_period(months: DataFrame, period) -> DataFrame:
    return months.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("n_months"))


def workforce_kpis(overview: DataFrame, months: DataFrame) -> DataFrame:
    """Quarterly headcount, flows and rates over the quarters holding window months."""
    q = dates.quarter_start("month_start")
    flows = overview.groupBy(q.alias("period")).agg(
        F.sum("headcount").alias("_hc"),
        *[F.sum(c).alias(c) for c in ["hire_count", "voluntary_term_count", "involuntary_term_count", "total_term_count", "net_change"]],
    )
    out = _months_per_period(months, q).join(flows, "period", "left")
    avg = (F.coalesce(F.col("_hc"), F.lit(0)) / F.col("n_months")).alias("avg_headcount")
    cnt = ["hire_count", "voluntary_term_count", "involuntary_term_count", "total_term_count", "net_change"]
    out = out.select(
        F.col("period").alias("quarter_start"), avg,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cnt],
    )
    return out.select(
        "quarter_start", "avg_headcount", *cnt,
        _rate(F.col("total_term_count"), F.col("avg_headcount")).alias("attrition_rate"),
        _rate(F.col("hire_count"), F.col("avg_headcount")).alias("hiring_rate"),
    )


def workforce_breakdown(overview: DataFrame, months: DataFrame) -> DataFrame:
    """Quarterly headcount and rates by (department, level), by department and for the company, from
    one rollup; ``grouping_level`` tells a subtotal from a NULL group value."""
    q = dates.quarter_start("month_start")
    rolled = overview.withColumn("period", q).rollup("period", "dept_id", "job_level").agg(
        F.sum("headcount").alias("_hc"), F.sum("hire_count").alias("hire_count"),
        F.sum("total_term_count").alias("total_term_count"), F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "dept_level").when(F.col("_g") == 1, "dept").when(F.col("_g") == 3, "all")
    )
    rolled = rolled.withColumn("grouping_level", level).filter(F.col("grouping_level").isNotNull())
    out = rolled.join(_months_per_period(months, q), "period", "inner")
    avg = F.col("_hc") / F.col("n_months")
    out = out.select(
        F.col("period").alias("quarter_start"), "grouping_level", "dept_id", "job_level",
        avg.alias("avg_headcount"), F.col("hire_count").cast("long"), F.col("total_term_count").cast("long"),
    )
    return out.select(
        "*",
        _rate(F.col("total_term_count"), F.col("avg_headcount")).alias("attrition_rate"),
        _rate(F.col("hire_count"), F.col("avg_headcount")).alias("hiring_rate"),
    )


def attrition_kpis(analysis: DataFrame, trend: DataFrame) -> DataFrame:
    """Yearly exits in the window, mean tenure at exit, voluntary and involuntary rates against the
    year's average headcount, and the regrettable share of voluntary exits."""
    y = F.year("month_start").cast("long")
    hc = trend.groupBy(y.alias("year")).agg(F.avg("headcount").alias("avg_headcount"))
    window = trend.select("month_start")
    exits = analysis.join(window.withColumnRenamed("month_start", "exit_month"), "exit_month", "left_semi")
    agg = exits.groupBy(F.year("exit_month").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("exit_count"),
        F.count_if(F.col("is_voluntary_term")).alias("voluntary_count"),
        F.count_if(F.col("is_involuntary_term")).alias("involuntary_count"),
        F.avg("tenure_years").alias("mean_tenure_years"),
        F.count_if(F.col("is_voluntary_term") & F.col("is_regrettable")).alias("_regret"),
    )
    out = hc.join(agg, "year", "left")
    cnt = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["exit_count", "voluntary_count", "involuntary_count"]]
    out = out.select("year", *cnt, "mean_tenure_years", "avg_headcount", F.coalesce("_regret", F.lit(0)).alias("_regret"))
    return out.select(
        "year", "exit_count", "voluntary_count", "involuntary_count", "mean_tenure_years", "avg_headcount",
        _rate(F.col("voluntary_count"), F.col("avg_headcount")).alias("voluntary_rate"),
        _rate(F.col("involuntary_count"), F.col("avg_headcount")).alias("involuntary_rate"),
        _rate(F.col("_regret"), F.col("voluntary_count")).alias("regrettable_share"),
    )


def attrition_decomposition(analysis: DataFrame) -> DataFrame:
    return analysis.groupBy("exit_month", "exit_type", "is_regrettable").agg(F.count(F.lit(1)).alias("exit_count"))


def tenure_distribution(analysis: DataFrame, width: float = 0.5) -> DataFrame:
    """Exits per tenure bucket of ``width`` years and exit type, with each bucket's share of its
    type. The share's denominator comes from a second, tiny aggregate over the buckets."""
    bucket = (F.floor(F.col("tenure_years") / F.lit(width)) * F.lit(width)).cast("double")
    cells = analysis.groupBy("exit_type", bucket.alias("bucket_start_years")).agg(F.count(F.lit(1)).alias("exit_count"))
    totals = cells.groupBy("exit_type").agg(F.sum("exit_count").alias("_n"))
    out = cells.join(totals, cells["exit_type"].eqNullSafe(totals["exit_type"]), "inner").drop(totals["exit_type"])
    return out.select("exit_type", "bucket_start_years", "exit_count", (F.col("exit_count") / F.col("_n")).alias("share"))


def performance_vs_attrition(analysis: DataFrame) -> DataFrame:
    agg = analysis.groupBy("last_performance_rating").agg(
        F.count(F.lit(1)).alias("exit_count"),
        F.count_if(F.col("is_voluntary_term")).alias("voluntary_count"),
        F.count_if(F.col("is_voluntary_term") & F.col("is_regrettable")).alias("_regret"),
        F.avg("tenure_years").alias("mean_tenure_years"),
    )
    return agg.select(
        "last_performance_rating", "exit_count", "voluntary_count",
        _rate(F.col("_regret"), F.col("voluntary_count")).alias("regrettable_share"), "mean_tenure_years",
    )


def succession_coverage(succession: DataFrame, employees: DataFrame) -> DataFrame:
    """Per department: plans, critical roles, critical roles with a ready successor, roles at risk and
    the coverage share."""
    rows = succession.join(employees.select("employee_id", "dept_id"), "employee_id", "left")
    crit = F.col("is_critical_role")
    agg = rows.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("plan_count"),
        F.count_if(crit).alias("critical_count"),
        F.count_if(crit & (F.col("successor_readiness_count") >= 1)).alias("covered_count"),
        F.count_if(F.col("is_succession_risk")).alias("at_risk_count"),
    )
    return agg.select("*", _rate(F.col("covered_count"), F.col("critical_count")).alias("coverage"))


def enps_by_department(fact_surveys: DataFrame) -> DataFrame:
    """Quarterly eNPS per department from raw scores: promoters score 9-10, detractors 0-6."""
    s = F.col("enps_score")
    agg = fact_surveys.groupBy(dates.quarter_start("survey_date").alias("quarter_start"), "dept_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(s >= 9).alias("promoters"),
        F.count_if(s <= 6).alias("detractors"),
    )
    return agg.select(
        "*", (F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("responses")).alias("enps")
    )


def manager_team_attrition(employees: DataFrame, at: dt.date = SNAPSHOT, months: int = 12) -> DataFrame:
    """Per manager: team size on ``at`` and voluntary exits from that team in the next ``months``."""
    s = F.lit(at)
    active = dates.is_active(F.col("hire_date"), F.col("exit_date"), s)
    team = employees.filter(active & F.col("manager_id").isNotNull())
    leave = (F.col("exit_type") == VOLUNTARY) & (F.col("exit_date") > s) & (F.col("exit_date") <= F.add_months(s, months))
    agg = team.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.count_if(leave).alias("voluntary_exits_12m"),
    )
    managers = employees.filter(active).select(F.col("employee_id").alias("manager_id")).distinct()
    managers = managers.withColumn("manager_active", F.lit(True))
    out = agg.join(managers, "manager_id", "left")
    return out.select(
        "manager_id", "team_size", "voluntary_exits_12m",
        (F.col("voluntary_exits_12m") / F.col("team_size")).alias("exit_rate"),
        F.coalesce(F.col("manager_active"), F.lit(False)).alias("manager_active"),
    )


def survey_participation(employees: DataFrame, surveys: DataFrame, first_month, last_month) -> DataFrame:
    """Quarterly pulse participation per current department: employee rows active at each window
    quarter start, and how many of them answered at least once during that quarter."""
    months = employees.select(
        "employee_id", "dept_id",
        F.explode(active_months(employees, "hire_date", "exit_date", first_month, last_month)).alias("m"),
    )
    active = months.filter(F.col("m") == dates.quarter_start("m")).withColumnRenamed("m", "quarter_start")
    answered = surveys.filter(F.col("survey_date").isNotNull()).select(
        "employee_id", dates.quarter_start("survey_date").alias("quarter_start")
    ).distinct().withColumn("_answered", F.lit(True))
    rows = active.join(answered, ["employee_id", "quarter_start"], "left")
    agg = rows.groupBy("quarter_start", "dept_id").agg(
        F.count(F.lit(1)).alias("active_count"), F.count_if(F.col("_answered")).alias("respondents")
    )
    return agg.select("*", (F.col("respondents") / F.col("active_count")).alias("participation_rate"))


# Tenure bands (label, first month of tenure, first month after the band) for the band measures.
TENURE_BANDS = [("<1y", 0, 12), ("1-2y", 12, 24), ("2-5y", 24, 60), ("5y+", 60, None)]


def attrition_by_tenure_band(employees: DataFrame, first_month, last_month) -> DataFrame:
    """Yearly voluntary and involuntary exit rates per tenure band against the band's average
    monthly headcount. Each employment spell is cut into band segments at its anniversaries, so the
    stock per band comes from the same +1/-1 delta operator as the workforce overview and no
    people x months table is built. Exits are the spells' own exit dates inside window months."""
    spells = employees.filter(F.col("hire_date").isNotNull())
    segs = []
    for band, lo, hi in TENURE_BANDS:
        start = F.add_months("hire_date", lo)
        end = F.add_months("hire_date", hi) if hi is not None else F.lit(None).cast("date")
        stop = F.when(F.col("exit_date").isNull(), end).when(end.isNull(), F.col("exit_date")).otherwise(F.least(end, F.col("exit_date")))
        segs.append(F.struct(F.lit(band).alias("b"), start.alias("s"), stop.alias("e")))
    parts = spells.select(F.explode(F.array(*segs)).alias("x")).select(
        F.col("x.b").alias("tenure_band"), F.col("x.s").alias("seg_start"), F.col("x.e").alias("seg_end")
    ).filter(F.col("seg_end").isNull() | (F.col("seg_start") < F.col("seg_end")))
    stock = monthly_stock(parts, "seg_start", "seg_end", first_month, last_month, by=["tenure_band"])
    months = employees.sparkSession.range(1).select(F.explode(dates.month_starts_between(first_month, last_month)).alias("month_start"))
    per_year = stock.groupBy(F.year("month_start").cast("long").alias("year"), "tenure_band").agg(F.sum("headcount").alias("_hc"))
    n_months = months.groupBy(F.year("month_start").cast("long").alias("year")).agg(F.count(F.lit(1)).alias("_n"))

    ex = spells.filter(F.col("exit_date").isNotNull() & F.col("exit_type").isin("term_voluntary", "term_involuntary"))
    ex = ex.filter(dates.month_start("exit_date").between(first_month, last_month))
    tenure = F.when(F.col("exit_date") < F.add_months("hire_date", 12), "<1y").when(
        F.col("exit_date") < F.add_months("hire_date", 24), "1-2y"
    ).when(F.col("exit_date") < F.add_months("hire_date", 60), "2-5y").otherwise("5y+")
    exits = ex.groupBy(F.year("exit_date").cast("long").alias("year"), tenure.alias("tenure_band")).agg(
        F.count_if(F.col("exit_type") == VOLUNTARY).alias("voluntary_exits"),
        F.count_if(F.col("exit_type") != VOLUNTARY).alias("involuntary_exits"),
    )
    cells = per_year.join(exits, ["year", "tenure_band"], "full").join(F.broadcast(n_months), "year", "inner")
    avg = (F.coalesce(F.col("_hc"), F.lit(0)) / F.col("_n")).alias("avg_headcount")
    out = cells.select(
        "year", "tenure_band", avg,
        F.coalesce("voluntary_exits", F.lit(0)).cast("long").alias("voluntary_exits"),
        F.coalesce("involuntary_exits", F.lit(0)).cast("long").alias("involuntary_exits"),
    )
    return out.select(
        "*",
        _rate(F.col("voluntary_exits"), F.col("avg_headcount")).alias("voluntary_rate"),
        _rate(F.col("involuntary_exits"), F.col("avg_headcount")).alias("involuntary_rate"),
    )
