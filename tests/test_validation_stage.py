"""The validation stage over written processed tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from carepulse.plans import jobs
from carepulse.plans.transform_stage import build_processed_tables
from carepulse.plans.validation import ValidationFailedError, validate_folder
from carepulse.sources.tables import table_path


def _inputs(folder):
    names = ("hospital_general_info", "readmissions", "timely_effective_care", "medicare_spending")
    return {n: table_path(folder, n) for n in names}


def test_validation_of_written_tables(spark, scratch_root, sf_small):
    out = tempfile.mkdtemp(dir=scratch_root)
    build_processed_tables(spark, _inputs(sf_small), out)
    report = os.path.join(tempfile.mkdtemp(dir=scratch_root), "report")
    # the small table set has fewer rows than the production minimums
    with pytest.raises(ValidationFailedError) as stopped:
        validate_folder(spark, out, report)
    checks = [(r.dataset, r.check) for r in stopped.value.results]
    assert checks[0] == ("hospital_master", "file_exists")
    assert ("readmissions_detail", "ref_integrity_hospital_master") in checks
    assert {r.check for r in stopped.value.failed} == {"row_count"}
    doc = json.loads(spark.read.text(report).first()["value"])
    assert list(doc["datasets"]) == ["hospital_master", "readmissions_detail", "state_summary"]
    assert doc["datasets"]["hospital_master"]["checks"][0]["check"] == "file_exists"
    # with minimums that fit, warnings alone don't stop the run
    least = dict.fromkeys(("hospital_master", "readmissions_detail", "state_summary"), 1)
    rows = validate_folder(spark, out, f"{report}-again", min_rows=least).collect()
    assert {r["overall_status"] for r in rows} == {"PASS"} and "WARN" in {r["status"] for r in rows}


def test_validation_stops_when_a_table_is_missing(spark, scratch_root):
    empty = tempfile.mkdtemp(dir=scratch_root)
    report = os.path.join(tempfile.mkdtemp(dir=scratch_root), "report")
    with pytest.raises(ValidationFailedError) as stopped:
        validate_folder(spark, empty, report)
    assert [r.check for r in stopped.value.failed] == ["file_exists"] * 3
    assert spark.read.text(report).count() == 1


def test_registered_validation_reports_every_table(spark, odd_dir):
    rows = jobs.validate_processed_tables(spark, odd_dir).collect()
    assert {r["dataset"] for r in rows} == {"hospital_master", "readmissions_detail", "state_summary"}
    assert {r["status"] for r in rows} <= {"PASS", "WARN", "FAIL"}
    assert {r["status"] for r in rows if r["check"] == "row_count"} == {"FAIL"}  # far fewer rows than the minimums


def test_approximate_jobs_cover_odd_tables(spark, odd_dir):
    for job in (jobs.approx_facilities_per_measure, jobs.approx_score_quantiles, jobs.sampled_score_means):
        assert job(spark, odd_dir).count() > 0
