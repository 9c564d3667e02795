"""Invariants of the processed tables and plans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from carepulse.plans import jobs
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_master_has_one_row_per_listing_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    listing = spark.read.parquet(os.path.join(data_dir, "hospital_general_info.parquet"))
    master = jobs.hospital_master(spark, data_dir)
    assert master.count() == listing.count()
    states = jobs.state_summary(spark, data_dir)
    total = states.agg(F.sum("hospital_count")).first()[0]
    assert total == master.where(F.col("state").isNotNull()).count()


@pytest.mark.parametrize(
    "name",
    ["state_summary", "penalty_by_state", "readmissions_by_condition", "spending_quartile_summary",
     "measure_benchmarks", "ownership_summary"],
)
def test_results_do_not_depend_on_partition_count(spark, sf_medium, name):
    job = getattr(jobs, name)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(job(spark, sf_medium))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(job(spark, sf_medium))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    # rounded outputs must agree exactly, unrounded means to the last bits
    assert_same_rows(one, many, tol=1e-12)


PLANNED = [
    "hospital_master", "state_summary", "top_hospitals", "chronic_high_readmitters", "cost_quality_quartiles",
    "timely_latest_scores", "measure_benchmarks", "hospital_measure_percentile", "reporting_completeness",
    "key_measure_scorecard", "orphan_facility_keys", "raw_duplicate_report", "facility_coverage",
    "hospital_info_upsert", "hospital_info_history", "penalty_persistence", "facility_record_linkage",
]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_have_no_python_udfs(spark, sf_small, name):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        getattr(jobs, name)(spark, sf_small).explain()
    plan = buffer.getvalue()
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize(
    "name",
    ["clean_readmissions", "hospital_master", "measure_benchmarks", "hot_facility_detection",
     "key_measure_scorecard", "reporting_completeness", "facility_coverage", "spending_duplicate_conflicts"],
)
def test_row_level_plans_have_no_windows(spark, sf_small, name):
    """Selection per key and per-group flags are aggregations, never windows
    over raw rows, so a hot key cannot pile up in one task."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        getattr(jobs, name)(spark, sf_small).explain()
    plan = buffer.getvalue()
    assert "Window " not in plan and "WindowGroupLimit" not in plan
