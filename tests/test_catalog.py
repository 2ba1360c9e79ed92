"""Relations published by name: the same list on every run, and no loss when a run stops part way."""

import pytest

from hrforge import jobs
from hrforge.sources.catalog import Catalog
from tests.helpers import rows_of, same_rows


def test_layers_hold_the_queries_rows(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    first = sorted(tuple(r) for r in jobs.layer_catalog(spark, folder, scratch, "trial_").collect())
    assert len(first) == 29
    again = sorted(tuple(r) for r in jobs.layer_catalog(spark, folder, scratch, "trial_").collect())
    assert again == first
    assert {(layer, kind) for layer, _, kind, _ in first} == {("raw", "table"), ("staging", "view"), ("core", "table"), ("marts", "view")}
    held = lambda name: spark.table(f"TRIAL_{name.upper()}")
    assert held("raw.employees").exceptAll(spark.read.parquet(f"{folder}/employees.parquet")).count() == 0
    for layer, name in (("staging", "stage_surveys"), ("core", "dim_job"), ("core", "fact_compensation"), ("marts", "monthly_hires"), ("marts", "attrition_features")):
        known = getattr(jobs, name)(spark, folder)
        assert held(f"{layer}.{name}").columns == known.columns
        assert same_rows(rows_of(held(f"{layer}.{name}")), rows_of(known))


def test_relations_read_staged_rows_that_were_worked_out_once(spark, data_root, scratch, monkeypatch):
    read, store = {}, Catalog.table

    def table(catalog, df, layer, relation):
        read[relation] = df.inputFiles()
        return store(catalog, df, layer, relation)

    monkeypatch.setattr(Catalog, "table", table)
    jobs.layer_catalog(spark, str(data_root / "sf0.001"), scratch, "once_")
    assert not [f for name, files in read.items() if name.startswith("fact_") for f in files if "/raw/employees/" in f]


def test_a_stopped_publish_keeps_the_earlier_rows(spark, scratch):
    catalog = Catalog(spark, scratch, "stopped_")
    catalog.table(spark.range(3), "core", "numbers")
    broken = spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id")
    with pytest.raises(Exception, match="stop"):
        catalog.table(broken, "core", "numbers")
    assert spark.table("stopped_core.numbers").count() == 3
    assert catalog.table(spark.range(4), "core", "numbers").count() == 4
    assert catalog.table(spark.range(2).selectExpr("id AS other"), "core", "numbers").columns == ["other"]
    assert catalog.stored_view(spark.range(5), "core", "numbers").count() == 5
    assert catalog.table(spark.range(6), "core", "numbers").count() == 6
