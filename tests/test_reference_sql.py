"""Every query that has reference SQL beside its code must agree with it."""

import pytest

from costlens import jobs
from tests.frames import assert_same_rows, queries_with_sql, reference_sql, run_duckdb, spark_rows


@pytest.mark.parametrize("name", queries_with_sql())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    actual = spark_rows(getattr(jobs, name)(spark, data_dir))
    expected = run_duckdb(reference_sql(name), data_dir)
    assert_same_rows(actual, expected)
