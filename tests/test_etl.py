"""The three stages chained: land, transform, validate."""

from __future__ import annotations

import tempfile

import pytest

from carepulse.plans.etl import run_etl
from carepulse.plans.validation import ValidationFailedError
from carepulse.sources.registry import DATASETS
from carepulse.sources.tables import read_table


def test_run_etl_end_to_end(spark, scratch_root, sf_small):
    out = tempfile.mkdtemp(dir=scratch_root)
    sources = {d.name: (lambda name=d.name: read_table(spark, sf_small, name)) for d in DATASETS}
    # minimums that fit the small tables
    least = dict.fromkeys(("hospital_master", "readmissions_detail", "state_summary"), 1)
    rows = run_etl(spark, sources, out, min_rows=least).collect()
    stages = [(r["stage"], r["item"], r["status"]) for r in rows]
    assert [s for s in stages if s[0] == "land"] == [("land", d.name, "success") for d in DATASETS]
    written = {r["item"]: r["rows"] for r in rows if r["stage"] == "transform"}
    assert written["hospital_master"] == read_table(spark, sf_small, "hospital_general_info").count()
    assert {r["item"] for r in rows if r["stage"] == "validate"} == {
        "hospital_master", "readmissions_detail", "state_summary"
    }


def test_run_etl_raises_when_tables_fail_their_checks(spark, scratch_root, sf_small):
    sources = {d.name: (lambda name=d.name: read_table(spark, sf_small, name)) for d in DATASETS}
    with pytest.raises(ValidationFailedError, match="row_count"):
        run_etl(spark, sources, tempfile.mkdtemp(dir=scratch_root))


def test_run_etl_stops_after_a_failed_landing(spark, scratch_root, sf_small):
    out = tempfile.mkdtemp(dir=scratch_root)
    sources = {d.name: (lambda name=d.name: read_table(spark, sf_small, name)) for d in DATASETS}

    def unavailable():
        raise OSError("source unavailable")

    sources["readmissions"] = unavailable
    rows = run_etl(spark, sources, out).collect()
    assert ("transform", "inputs", "failed") in [(r["stage"], r["item"], r["status"]) for r in rows]
    assert not [r for r in rows if r["stage"] == "validate"]
