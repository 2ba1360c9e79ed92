"""Each query with a reference statement must return the same rows as DuckDB running that statement
over the same raw tables, on the regular sample and on the sample with odd rows."""

import pytest

from hrforge import jobs
from hrforge.plans import reference_sql, reference_sql_names
from tests.helpers import diff, duck_rows, rows_of, same_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, data_root, name, sample):
    folder = str(data_root / sample)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(reference_sql(name), folder)
    assert cols == df.columns
    got = rows_of(df)
    assert same_rows(got, expected), diff(got, expected)
