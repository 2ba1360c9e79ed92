"""How the organisation is paid, led and moves: pay position per department and level, spans and depth
below each manager, and the quarterly headcount bridge.

An employee's organisation on a day is that of the history version in force when the day ends, so an
extract sent on that day counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrforge.functions import dates
from hrforge.operators.stock import active_months
from hrforge.plans.pay import current_pay
from hrforge.session import checkpoint

NO_DEPARTMENT, NO_MANAGER = "__NO_DEPT__", "__NO_MGR__"


def _in_force(valid_from: Column, valid_to: Column, day: Column) -> Column:
    end = dates.midnight_utc(F.date_add(day, 1))
    return (valid_from < end) & (end <= valid_to)


def _version_at(day: Column) -> Column:
    """The entry of ``versions`` in force on ``day``, or NULL."""
    return F.get(F.filter("versions", lambda v: _in_force(v["valid_from"], v["valid_to"], day)), F.lit(0))


def compa_ratio_heatmap(employees: DataFrame, compensation: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per department and job level of current employees: how many there are, how many have a known
    pay ratio, its mean and the share below the band midpoint. Unknown departments and levels are
    groups of their own."""
    staff = employees.where("exit_date IS NULL").select("employee_id", "dept_id", "job_id")
    rows = staff.join(current_pay(compensation).select("employee_id", "compa_ratio"), "employee_id", "left")
    rows = rows.join(jobs.select("job_id", "job_level"), "job_id", "left")
    known = F.count("compa_ratio")
    return rows.groupBy("dept_id", "job_level").agg(
        F.count(F.lit(1)).alias("employee_count"),
        known.alias("with_ratio_count"),
        F.avg("compa_ratio").alias("avg_compa_ratio"),
        F.try_divide(F.count_if(F.col("compa_ratio") < 1.0), known).alias("below_midpoint_share"),
    )


def span_of_control_history(employees: DataFrame, history: DataFrame, first_month: Column, last_month: Column) -> DataFrame:
    """Active employees per manager at each month start, by the reporting lines then in force.

    Employees meet their history versions once; months are spread out after that join and counted
    before the next shuffle."""
    months = active_months(employees, "hire_date", "exit_date", first_month, last_month)
    active = employees.select("employee_id", months.alias("months")).groupBy("employee_id").agg(
        F.array_distinct(F.flatten(F.collect_set("months"))).alias("months")
    )
    lines = history.where(F.col("manager_id_safe") != NO_MANAGER).select("employee_id", F.col("manager_id_safe").alias("manager_id"), "valid_from", "valid_to")
    led = active.join(lines, "employee_id").select("manager_id", "valid_from", "valid_to", F.explode("months").alias("month_start"))
    led = led.where(_in_force(F.col("valid_from"), F.col("valid_to"), F.col("month_start")))
    return led.groupBy("month_start", "manager_id").agg(F.count(F.lit(1)).alias("direct_reports"))


def workforce_movement(employees: DataFrame, history: DataFrame, jobs: DataFrame, first_month: Column, last_month: Column) -> DataFrame:
    """Headcount of every department at the start and end of each full quarter from ``first_month`` to
    ``last_month``, and the joiners, leavers, transfers and promotions between them.

    Employees without a history version on a day count under their current department and job. A
    promotion is a move to a job with a higher band midpoint."""
    bands = jobs.select("job_id", "band_midpoint")
    version = F.struct("valid_from", "valid_to", F.col("dept_id_safe").alias("dept"), F.col("band_midpoint").alias("band"))
    versions = history.join(bands, "job_id", "left").groupBy("employee_id").agg(F.collect_list(version).alias("versions"))
    quarters = F.filter(
        dates.month_starts_between(first_month, last_month),
        lambda m: (F.month(m) % 3 == 1) & (F.add_months(m, 2) <= last_month),
    )
    rows = employees.select("employee_id", "hire_date", "exit_date", "dept_id", "job_id").join(bands, "job_id", "left")
    rows = rows.join(versions, "employee_id", "left").withColumn("quarter_start", F.explode(quarters))
    for side, day in (("a", F.col("quarter_start")), ("b", F.add_months("quarter_start", 3))):
        own = F.struct(F.coalesce("dept_id", F.lit(NO_DEPARTMENT)).alias("dept"), F.col("band_midpoint").alias("band"))
        found = _version_at(day)
        place = F.when(found.isNull(), own).otherwise(F.struct(found["dept"].alias("dept"), found["band"].alias("band")))
        here = F.coalesce(dates.is_active(F.col("hire_date"), F.col("exit_date"), day), F.lit(False))
        rows = rows.withColumn(side, F.when(here, place))
    a, b = F.col("a"), F.col("b")
    moved = a.isNotNull() & b.isNotNull() & (a["dept"] != b["dept"])
    promoted = F.coalesce(b["band"] > a["band"], F.lit(False))
    no = F.lit(False)
    counts = ("opening_headcount", "joiners", "transfers_in", "transfers_out", "leavers", "closing_headcount", "promotions")

    def entry(dept: Column, *flags: Column) -> Column:
        return F.struct(dept.alias("dept_id_safe"), *[f.alias(c) for c, f in zip(counts, flags, strict=True)])

    opening = F.when(a.isNotNull(), entry(a["dept"], F.lit(True), no, no, moved, b.isNull(), no, no))
    closing = F.when(b.isNotNull(), entry(b["dept"], no, a.isNull(), moved, no, no, F.lit(True), promoted))
    rows = rows.select("quarter_start", F.explode(F.array_compact(F.array(opening, closing))).alias("e")).select("quarter_start", "e.*")
    return rows.groupBy("quarter_start", "dept_id_safe").agg(*[F.count_if(F.col(c)).alias(c) for c in counts])


def _reporting_pairs(lines: DataFrame) -> DataFrame:
    """(employee_id, manager_id, level) for everybody's direct and indirect managers, by the shortest way.

    Each round doubles the levels covered: whoever is exactly ``span`` lines up passes on all managers
    within ``span`` lines of their own."""
    spark = lines.sparkSession
    reached, span = checkpoint(spark, lines.withColumn("level", F.lit(1)), "reporting_lines"), 1
    while not (top := reached.where(F.col("level") == span)).isEmpty():
        onward = reached.select(F.col("employee_id").alias("via"), F.col("manager_id").alias("next"), F.col("level").alias("more"))
        further = top.join(onward, F.col("manager_id") == F.col("via"))
        further = further.select("employee_id", F.col("next").alias("manager_id"), (F.col("level") + F.col("more")).alias("level"))
        shortest = reached.unionByName(further).groupBy("employee_id", "manager_id").agg(F.min("level").alias("level"))
        reached, span = checkpoint(spark, shortest, "reporting_lines"), 2 * span
    return reached


def _gather(nodes: DataFrame) -> DataFrame:
    """Add up ``staff`` and ``depth`` of everybody below each node along single reporting lines (``up``), and
    spread ``shared`` to all nodes above.

    Each round doubles the lines covered: a node passes what it has gathered to the node ``span`` lines up. Only
    nodes in a loop are reached over any distance, so the rounds end when the nodes reached stay the same; these
    are then ``shared`` too, and their own sums mean nothing."""
    spark, span, before = nodes.sparkSession, 1, None
    while True:
        below = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
            F.sum("staff").alias("more"), (F.max("depth") + span).alias("deeper"), F.bool_or("shared").alias("passed_on")
        )
        onward = nodes.where("up IS NOT NULL").select(F.col("id").alias("up"), F.col("up").alias("next"))
        nodes = checkpoint(spark, nodes.join(below, "id", "left").join(onward, "up", "left").select(
            "id", F.col("next").alias("up"),
            (F.col("staff") + F.coalesce("more", F.lit(0))).alias("staff"), F.greatest("depth", "deeper").alias("depth"),
            (F.col("shared") | F.coalesce("passed_on", F.lit(False))).alias("shared"), F.col("more").isNotNull().alias("reached"),
        ), "reporting_lines")
        reached, span = nodes.where("reached").count(), 2 * span
        if reached in (0, before):
            return nodes.select("id", "staff", "depth", (F.col("shared") | F.col("reached")).alias("shared"))
        before = reached


def org_rollup(employees: DataFrame) -> DataFrame:
    """Active employees directly and indirectly below each manager, the levels between them and whether
    the manager is part of a reporting loop.

    Below most managers everybody has one manager, so their teams are disjoint and simply add up. Teams can
    overlap only in loops and above employees with several managers. These shared nodes are compared pair by
    pair, each standing for itself and the disjoint teams that hang from it; the shortest way to a manager
    counts, so loops end and nobody counts twice."""
    spark = employees.sparkSession
    staff = employees.groupBy("employee_id").agg(
        F.count_if(F.col("exit_date").isNull()).cast("boolean").alias("active"), F.collect_set("manager_id").alias("managers")
    )
    leads = staff.select(F.explode("managers").alias("employee_id")).distinct().withColumn("leads", F.lit(True))
    people = checkpoint(spark, staff.join(leads, "employee_id", "full_outer").select(
        F.col("employee_id").alias("id"), F.coalesce("active", F.lit(False)).alias("active"), F.coalesce("managers", F.array().cast("array<string>")).alias("managers"),
        (F.col("leads").isNotNull() | (F.size("managers") > 1)).alias("is_node"),
    ), "reporting_lines")
    single = F.size("managers") == 1
    lines = people.select(F.explode("managers").alias("manager_id"), F.col("id").alias("employee_id"), "active", "is_node", single.alias("single"))
    teams = lines.groupBy(F.col("manager_id").alias("id")).agg(
        F.count_if(F.col("active") & (F.col("employee_id") != F.col("manager_id"))).alias("direct_reports"),
        F.count_if(F.col("active") & ~F.col("is_node")).alias("others"), F.bool_or(~F.col("single")).alias("below_shared"),
    )
    others = F.coalesce("others", F.lit(0))
    nodes = checkpoint(spark, people.where("is_node").join(teams, "id", "left").select(
        "id", "active", "managers", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"), F.when(single, F.col("managers")[0]).alias("up"),
        (others + F.col("active").cast("long")).alias("staff"), F.when(others > 0, 1).when(F.col("active"), 0).alias("depth"),
        (F.coalesce("below_shared", F.lit(False)) | (F.size("managers") > 1)).alias("shared"),
    ), "reporting_lines")
    sums = _gather(nodes.select("id", "up", "staff", "depth", "shared"))
    alone = sums.where("NOT shared").select("id", F.col("staff").alias("total"), F.col("depth").alias("levels"), F.lit(False).alias("in_loop"))

    shared = sums.where("shared").select("id")
    hanging = sums.where("NOT shared").join(nodes.select("id", "up"), "id").groupBy(F.col("up").alias("id")).agg(
        F.sum("staff").alias("more"), (F.max("depth") + 1).alias("deeper")
    )
    own = checkpoint(spark, nodes.join(shared, "id", "left_semi").join(hanging, "id", "left").select(
        "id", "managers", (F.col("staff") + F.coalesce("more", F.lit(0))).alias("staff"), F.greatest("depth", "deeper").alias("depth"),
    ), "reporting_lines")
    pairs = _reporting_pairs(own.select(F.col("id").alias("employee_id"), F.explode("managers").alias("manager_id")))
    loop = F.col("employee_id") == F.col("manager_id")
    itself = own.select(F.col("id").alias("employee_id"), F.col("id").alias("manager_id"), F.lit(0).alias("level"), F.lit(False).alias("loop"))
    ways = pairs.select("employee_id", "manager_id", "level", loop.alias("loop")).union(itself)
    ways = ways.join(own.select(F.col("id").alias("employee_id"), "staff", "depth"), "employee_id")
    together = ways.groupBy(F.col("manager_id").alias("id")).agg(
        F.sum(F.when(~F.col("loop"), F.col("staff"))).alias("total"), F.max(F.when(~F.col("loop"), F.col("level") + F.col("depth"))).alias("levels"),
        F.bool_or("loop").alias("in_loop"),
    )
    return alone.union(together).join(nodes.select("id", "active", "direct_reports"), "id").select(
        F.col("id").alias("manager_id"), "direct_reports", (F.col("total") - F.col("active").cast("long")).alias("total_reports"),
        F.col("levels").cast("long").alias("levels_below"), "in_loop",
    ).where("total_reports > 0")
