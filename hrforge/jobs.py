"""Runnable jobs: each takes a session and the folder holding the raw tables and returns the result
as a DataFrame. Jobs that publish write below ``warehouse_root`` (by default a fresh run folder in the
cluster's shared checkpoint folder) and return the published table read back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hrforge.functions.dates import snapshot_anchor
from hrforge.operators.contract import check_contract
from hrforge.plans import build, equity, features, history, layers, marts, metrics, model, organisation, parity, pay, quality, spells, validation
from hrforge.plans.history import HistoryStore
from hrforge.plans.warehouse import Warehouse
from hrforge.session import checkpoint, run_folder
from hrforge.sources import exports, load
from hrforge.sources.catalog import Catalog
from hrforge.sources.raw import RawTables
from hrforge.sources.sinks import publish, read_published
from hrforge.streaming import signals


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.at(spark, raw_dir)


def _publish_and_read(df: DataFrame, root: str, layer: str, name: str, partition_by=()) -> DataFrame:
    publish(df, root, layer, name, partition_by=partition_by)
    return read_published(df.sparkSession, root, layer, name, schema=df.schema)


# staging
def stage_employees(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).employees


def stage_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).events


def stage_compensation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).compensation


def stage_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).ratings


def stage_surveys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).surveys


def stage_succession(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).succession


# dimensions and facts
def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_date


def dim_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_department


def dim_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_location


def dim_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_job


def fact_workforce_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).fact_events


def fact_compensation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).fact_compensation


def fact_performance_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).fact_ratings


def fact_survey_responses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).fact_surveys


# marts
def monthly_hires(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.monthly_hires(RawTables(spark, raw_dir).workforce_events)


def workforce_overview(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Builds the overview and publishes it partitioned by ``month_start``."""
    root = warehouse_root or run_folder(spark, "warehouse")
    df = marts.workforce_overview(_wh(spark, raw_dir))
    return _publish_and_read(df, root, "marts", "workforce_overview", partition_by=["month_start"])


def attrition_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.attrition_analysis(_wh(spark, raw_dir))


# workforce measures
def _overview(wh: Warehouse) -> DataFrame:
    return marts.workforce_overview(wh)


def workforce_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return metrics.workforce_trend(_overview(wh), wh.window_months)


def workforce_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return metrics.workforce_kpis(_overview(wh), wh.window_months)


def workforce_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return metrics.workforce_breakdown(_overview(wh), wh.window_months)


def attrition_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    trend = metrics.workforce_trend(_overview(wh), wh.window_months)
    return metrics.attrition_kpis(marts.attrition_analysis(wh), trend)


def attrition_decomposition(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.attrition_decomposition(marts.attrition_analysis(_wh(spark, raw_dir)))


def tenure_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.tenure_distribution(marts.attrition_analysis(_wh(spark, raw_dir)))


def performance_vs_attrition(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.performance_vs_attrition(marts.attrition_analysis(_wh(spark, raw_dir)))


def succession_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return metrics.succession_coverage(wh.succession, wh.employees)


def enps_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.enps_by_department(_wh(spark, raw_dir).fact_surveys)


def survey_participation(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    first, last = wh.window_month_bounds()
    return metrics.survey_participation(wh.employees, wh.surveys, first, last)


def attrition_by_tenure_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    first, last = wh.window_month_bounds()
    return metrics.attrition_by_tenure_band(wh.employees, first, last)


def manager_team_attrition(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.manager_team_attrition(_wh(spark, raw_dir).employees)


# pay
def current_pay(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pay.current_pay(RawTables(spark, raw_dir).compensation)


def salary_as_of(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Pay in force at each window month start, published partitioned by ``month_start``."""
    wh = _wh(spark, raw_dir)
    first, last = wh.window_month_bounds()
    df = pay.salary_as_of(wh.employees, wh.raw.compensation, first, last)
    root = warehouse_root or run_folder(spark, "warehouse")
    return _publish_and_read(df, root, "marts", "salary_as_of", partition_by=["month_start"])


def market_compa_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return pay.market_compa_ratio(raw.compensation, raw.employees, raw.jobs)


def salary_roll(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return pay.salary_roll(raw.compensation, raw.employees, raw.jobs)


# features
def _store_features(wh: Warehouse, root: str | None, snaps: Sequence[dt.date] = (features.SNAPSHOT,), **options) -> tuple[DataFrame, str]:
    """Compute the feature rows once, keep those that break a NOT NULL constraint in the quarantine layer
    and return the others with the warehouse folder."""
    root = root or run_folder(wh.spark, "warehouse")
    published, quarantined = features.attrition_features(wh, snaps, keep=True, **options)
    publish(quarantined, root, "quarantine", "attrition_features", partition_by=["snapshot_date"], replace_partitions=True, covers=snaps)
    return published, root


def attrition_features(
    spark: SparkSession, raw_dir: str, warehouse_root: str | None = None, snapshot: dt.date | None = features.SNAPSHOT
) -> DataFrame:
    """Feature rows of the employees active on ``snapshot``; None stands for the latest day whose label
    window has closed."""
    return _store_features(_wh(spark, raw_dir), warehouse_root, [snapshot or snapshot_anchor()])[0]


def attrition_features_quarterly(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Feature snapshots at every quarter start 2022-2025, published with one partition per
    snapshot date (rerunning a date replaces only its partition)."""
    snaps = features.quarter_starts(dt.date(2022, 1, 1), dt.date(2025, 1, 1))
    published, root = _store_features(_wh(spark, raw_dir), warehouse_root, snaps)
    publish(published, root, "marts", "attrition_features", partition_by=["snapshot_date"], replace_partitions=True, covers=snaps)
    return read_published(spark, root, "marts", "attrition_features", schema=published.schema)


def _history_store(spark: SparkSession, store_root: str | None) -> HistoryStore:
    return HistoryStore(spark, store_root or run_folder(spark, "employee_history"))


def employee_history(spark: SparkSession, raw_dir: str, store_root: str | None = None) -> DataFrame:
    """Type 2 history from the monthly extracts. With ``store_root`` the versioned store there is
    extended (a rerun applies only loads after the last committed one); without it a fresh store is
    built."""
    return history.employee_history(_history_store(spark, store_root), RawTables(spark, raw_dir).employee_updates)


def employee_snapshot_run(spark: SparkSession, raw_dir: str, store_root: str | None = None) -> DataFrame:
    """The history from the extracts, then the current employees table merged in as one more load."""
    raw = RawTables(spark, raw_dir)
    store = _history_store(spark, store_root)
    history.employee_history(store, raw.employee_updates)
    return history.snapshot_run(store, raw.employees)


def headcount_by_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    hist = employee_history(spark, raw_dir)
    first, last = wh.window_month_bounds()
    return history.headcount_by_history(wh.employees, hist, first, last)


def headcount_by_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly headcount per location in force at each month start, from the Type 2 history."""
    wh = _wh(spark, raw_dir)
    hist = employee_history(spark, raw_dir)
    first, last = wh.window_month_bounds()
    return history.headcount_by_history(wh.employees, hist, first, last, attribute="location_id_safe")


def attrition_features_asof(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _wh(spark, raw_dir)
    hist = employee_history(spark, raw_dir)
    return _store_features(wh, warehouse_root, asof=True, history=hist)[0]


def compa_ratio_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current pay position per department and job level."""
    wh = _wh(spark, raw_dir)
    return organisation.compa_ratio_heatmap(wh.employees, wh.raw.compensation, wh.raw.jobs)


def pay_equity_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gender pay gap of current employees: raw, at equal jobs, and at equal jobs and ratings."""
    wh = _wh(spark, raw_dir)
    return equity.pay_equity_regression(wh.employees, wh.raw.compensation, wh.raw.jobs, wh.raw.performance_ratings)


def span_of_control_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Direct reports per manager at each month start of the observation window."""
    wh = _wh(spark, raw_dir)
    return organisation.span_of_control_history(wh.employees, employee_history(spark, raw_dir), *wh.window_month_bounds())


def workforce_movement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarterly headcount bridge per department."""
    wh = _wh(spark, raw_dir)
    return organisation.workforce_movement(wh.employees, employee_history(spark, raw_dir), wh.raw.jobs, *wh.window_month_bounds())


def org_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Size and depth of the organisation below each manager."""
    return organisation.org_rollup(RawTables(spark, raw_dir).employees)


def feature_mutability(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.feature_mutability(attrition_features(spark, raw_dir))


def feature_contract_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    rows = features.feature_rows(_wh(spark, raw_dir))
    return check_contract(rows, features.FEATURE_CONTRACT)


def feature_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return parity.feature_profile(attrition_features(spark, raw_dir))


def feature_parity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Profile of the 2024-07-01 build against a second build for 2024-07-02."""
    wh = _wh(spark, raw_dir)
    a, _ = features.attrition_features(wh, [features.SNAPSHOT])
    b, _ = features.attrition_features(wh, [features.SNAPSHOT + dt.timedelta(days=1)])
    return parity.feature_parity(parity.feature_profile(a), parity.feature_profile(b))


def require_feature_parity(build: DataFrame, other: DataFrame) -> None:
    """Raise if the profiles of two builds of the feature table differ in any metric."""
    compared = parity.feature_parity(parity.feature_profile(build), parity.feature_profile(other))
    if not parity.parity_verdict(compared):
        failed = sorted(r["metric"] for r in compared.where("NOT passed").collect())
        raise ValueError(f"the feature builds differ in {', '.join(failed)}")


def survey_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.survey_coverage(attrition_features(spark, raw_dir))


def voluntary_exit_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Train on quarterly snapshots up to 2022-10-01, evaluate on 2023-10-01 to 2024-10-01 (label
    windows closed by the end of 2025) and score the employees active on 2025-01-01."""
    snaps = features.quarter_starts(dt.date(2022, 1, 1), dt.date(2025, 1, 1))
    published, _ = features.attrition_features(_wh(spark, raw_dir), snaps)
    # Training makes several passes over the features; a checkpoint stores them once.
    stored = checkpoint(spark, published)
    scores, _ = model.voluntary_exit_model(stored, dt.date(2022, 10, 1), dt.date(2024, 10, 1), dt.date(2025, 1, 1))
    return scores


# quality
def source_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.source_tests(RawTables(spark, raw_dir))


def model_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return build.model_tests(wh, employee_history(spark, raw_dir), run_folder(spark, "model_tests"))


def foreign_key_integrity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.foreign_key_integrity(RawTables(spark, raw_dir))


def events_before_hire(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return quality.events_before_hire(raw.workforce_events, raw.employees)


def same_day_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.same_day_events(RawTables(spark, raw_dir).workforce_events)


def under_age_hires(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.under_age_hires(RawTables(spark, raw_dir).employees)


def timeline_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.timeline_checks(RawTables(spark, raw_dir))


def derived_code_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.derived_code_checks(RawTables(spark, raw_dir))


# statistics
def benchmark_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.benchmark_metrics(RawTables(spark, raw_dir))


def benchmark_grades(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.benchmark_grades(benchmark_metrics(spark, raw_dir))


def distribution_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.distribution_checks(RawTables(spark, raw_dir))


def survival_frame(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.survival_frame(RawTables(spark, raw_dir)).drop("dept_id")


def kaplan_meier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.survival_curve(validation.survival_frame(RawTables(spark, raw_dir)))


def survival_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.survival_summary(kaplan_meier(spark, raw_dir))


def survival_by_department(spark: SparkSession, raw_dir: str) -> DataFrame:
    frame = validation.survival_frame(RawTables(spark, raw_dir))
    return validation.survival_curve(frame, by=["dept_id"])


def spearman_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.spearman_checks(RawTables(spark, raw_dir))


def compa_ratio_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.compa_ratio_histogram(RawTables(spark, raw_dir).compensation)


def rating_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.rating_distribution(RawTables(spark, raw_dir).performance_ratings)


def span_of_control(spark: SparkSession, raw_dir: str) -> DataFrame:
    return validation.span_of_control(RawTables(spark, raw_dir).employees)


def statistical_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return validation.statistical_validation(
        validation.benchmark_grades(validation.benchmark_metrics(raw)),
        validation.distribution_checks(raw),
        validation.survival_summary(validation.survival_curve(validation.survival_frame(raw))),
        validation.spearman_checks(raw),
        quality.foreign_key_integrity(raw),
    )


# spell rules
def events_from_spells(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spells.events_from_spells(RawTables(spark, raw_dir).employees)


def event_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return spells.event_reconciliation(spells.events_from_spells(raw.employees), raw.workforce_events)


def window_censoring(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spells.window_censoring(RawTables(spark, raw_dir).employees)


def review_schedule(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return spells.review_schedule(raw.employees, raw.performance_ratings)


def pay_review_schedule(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return spells.pay_review_schedule(raw.employees, raw.compensation)


def regrettable_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return spells.regrettable_risk(raw.workforce_events, raw.employees, raw.succession_plan)


def regrettable_calibration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spells.regrettable_calibration(RawTables(spark, raw_dir).workforce_events.distinct())


# loads, builds and streams
def raw_load(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return load.raw_load(spark, raw_dir, warehouse_root or run_folder(spark, "warehouse"))


def layer_catalog(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None, prefix: str = "") -> DataFrame:
    """Publish the layers of the warehouse as namespaces, readable as ``layer.relation``, and list them."""
    root = warehouse_root or run_folder(spark, "warehouse")
    return layers.publish_layers(Catalog(spark, root, prefix), RawTables(spark, raw_dir))


def csv_load(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Export the raw tables as CSV, load the files into the raw layer and describe every column."""
    root = warehouse_root or run_folder(spark, "warehouse")
    return exports.csv_round_trip(RawTables(spark, raw_dir), run_folder(spark, "exports"), root)


def warehouse_build(spark: SparkSession, raw_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return build.warehouse_build(spark, raw_dir, warehouse_root or run_folder(spark, "warehouse"))


def event_flows_stream(spark: SparkSession, raw_dir: str, state_root: str | None = None) -> DataFrame:
    """Monthly flows maintained by a stream over the event files; restarts resume from the
    checkpoint below ``state_root``."""
    root = state_root or run_folder(spark, "event_flows")
    return signals.run_event_flows(spark, raw_dir, f"{root}/sink", f"{root}/checkpoint")


def survey_signals_stream(spark: SparkSession, raw_dir: str, state_root: str | None = None) -> DataFrame:
    root = state_root or run_folder(spark, "survey_signals")
    return signals.run_survey_signals(spark, raw_dir, f"{root}/sink", f"{root}/checkpoint")
