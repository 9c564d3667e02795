"""Jobs that write: run twice on one folder, they leave one correct table."""

from __future__ import annotations

import tempfile

import pytest

from carepulse.plans import jobs
from carepulse.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, rows_of_spark

BATCH = ["timely_latest_scores", "hospital_info_upsert", "hospital_info_history", "parse_api_pages", "build_processed_tables", "land_raw_extracts"]
STREAMS = ["stream_land_timely", "stream_timely_dedup", "stream_landing_counts", "stream_late_row_quarantine", "stream_latest_timely_scores", "stream_hospital_updates_merge"]


@pytest.mark.parametrize("name", BATCH)
def test_a_second_run_replaces_the_first(spark, scratch_root, sf_small, odd_dir, name):
    folder, job = tempfile.mkdtemp(dir=scratch_root), getattr(jobs, name)
    job(spark, sf_small, folder)
    assert_same_rows(rows_of_spark(job(spark, odd_dir, folder)), rows_of_spark(job(spark, odd_dir)))


@pytest.mark.parametrize("name", STREAMS)
def test_a_restarted_stream_goes_on_where_it_stopped(spark, scratch_root, odd_dir, name):
    folder, job = tempfile.mkdtemp(dir=scratch_root), getattr(stream_jobs, name)
    first = rows_of_spark(job(spark, odd_dir, folder))
    assert_same_rows(rows_of_spark(job(spark, odd_dir, folder)), first)
