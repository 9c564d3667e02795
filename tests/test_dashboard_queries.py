"""Every query that has reference SQL, against that SQL.

Each query runs in Spark over the raw test tables and in DuckDB through its
reference SQL; the results must agree as multisets (or in order, for the
top-k reports whose order is part of the answer).
"""

from __future__ import annotations

import pytest

from carepulse.plans import jobs
from carepulse.streaming import jobs as stream_jobs
from carepulse.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_over_folder, rows_of_duckdb, rows_of_spark

@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    con = duckdb_over_folder(data_dir)
    expected = rows_of_duckdb(con, reference_sql(name))
    job = getattr(stream_jobs, name) if name.startswith("stream_") else getattr(jobs, name)
    actual = rows_of_spark(job(spark, data_dir))
    assert_same_rows(actual, expected)
