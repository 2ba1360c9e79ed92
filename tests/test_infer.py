"""Inferred column types: every value counts, however the rows are dealt over files."""

import pytest

from hrforge.operators.infer import infer_types
from hrforge.sources import exports

# Invented fields: the values of a column and the narrowest type that fits them all.
CASES = [
    (["True", "false", "TRUE"], "boolean"), (["1", "0"], "bigint"), (["-9223372036854775808", "+7"], "bigint"),
    (["9223372036854775808", "1"], "double"), (["1", ".5", "2.", "1e-3", "-Infinity"], "double"), (["NaN", "1"], "string"),
    (["2024-02-29"], "date"), (["2023-02-29"], "string"), (["2024-2-9"], "string"), (["2024-01-01", "2024-01-01T10:20:30.123456Z"], "timestamp"),
    (["2024-01-01 10:20", "2024-01-01T10:20:30+02:00"], "timestamp"), (["2024-01-01T25:00"], "string"), ([" 1"], "string"), (["1", "True"], "string"),
    ([None, ""], None), (["1", "", None], "bigint"), (["1\n"], "string"), (["1d", "2f"], "string"), (["31/12/2024"], "string"),
]


@pytest.mark.parametrize(("values", "kind"), CASES)
def test_narrowest_type(spark, values, kind):
    frame = spark.createDataFrame([(v,) for v in values], "x string")
    row = infer_types(frame, {"x": "bigint"}).first()
    assert (row["inferred_type"], row["filled_count"]) == (kind, sum(bool(v) for v in values))
    wrong = sorted(v for v in values if v and not v.lstrip("+-").isdigit() or v == "9223372036854775808")
    assert (row["misfit_count"], row["first_misfit"]) == (len(wrong), wrong[0] if wrong else None)


def test_files_of_a_table_count_together(spark, scratch):
    frame = spark.createDataFrame([("D1", "a, \"b\"\nc"), ("D2", None), ("3", "4")], "dept_id string, dept_name string")
    exports.export_csv(frame, "departments", f"{scratch}/a")
    exports.export_csv(frame.where("dept_id = '3'"), "departments", f"{scratch}/b")
    exports.export_csv(frame.where("dept_id <> '3'"), "departments", f"{scratch}/c")
    whole = exports.column_types(spark, {"departments": f"{scratch}/a"}).collect()
    assert [(r["table_name"], r["column_name"], r["inferred_type"], r["filled_count"]) for r in whole] == [("departments", "dept_id", "string", 3), ("departments", "dept_name", "string", 2)]
    assert exports.column_types(spark, {"departments": [f"{scratch}/b", f"{scratch}/c"]}).collect() == whole


def test_a_wrong_header_in_a_later_file_fails_only_that_table(spark, scratch):
    frame = spark.createDataFrame([("D1", "a")], "dept_id string, dept_name string")
    exports.export_csv(frame, "departments", f"{scratch}/in/a")
    frame.toDF("dept_id", "title").write.options(**exports.FORMAT).csv(f"{scratch}/in/b")
    assert exports.load_csv(spark, f"{scratch}/in/a", "departments", f"{scratch}/wh")
    assert not exports.load_csv(spark, f"{scratch}/in/*", "departments", f"{scratch}/wh")
    assert spark.read.parquet(f"{scratch}/wh/raw/departments").count() == 1


def test_a_value_is_matched_with_each_pattern_once(spark, capsys):
    infer_types(spark.createDataFrame([("2024-01-01",)], "x string"), {"x": "date"}).explain()
    assert capsys.readouterr().out.count("RLIKE") == 4
