"""Queries whose results plain SQL can't state well, against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime

import pytest

from carepulse.plans import intake, jobs

NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)", re.ASCII)


def _number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def _sorted(entries):
    """Without repeats, by the fields in order, nulls first."""
    return sorted(set(entries), key=lambda e: [(x is not None, x if x is not None else 0) for x in e])


@pytest.mark.parametrize("folder", ["odd_dir", "sf_small"])
def test_profiles_hold_every_entry_once_and_sorted(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = {name: jobs.raw(spark, data_dir, name).collect() for name in ("readmissions", "readmissions_history", "complications_deaths", "medicare_spending")}
    lists = {name: defaultdict(list) for name in ("readmissions", "timely_care", "complications")}
    for r in [*rows["readmissions"], *rows["readmissions_history"]]:
        year = r["fiscal_year"] if "fiscal_year" in r else 2025
        lists["readmissions"][r["facility_id"].zfill(6)].append((year, r["measure_name"], _number(r["excess_readmission_ratio"])))
    for r in jobs.timely_latest_scores(spark, data_dir).collect():
        try:
            day = datetime.strptime(r["end_date"], "%m/%d/%Y").date()
        except ValueError:
            day = None
        lists["timely_care"][r["facility_id"]].append((r["measure_id"], day, r["score"]))
    for r in rows["complications_deaths"]:
        lists["complications"][r["facility_id"].zfill(6)].append((r["measure_id"], r["compared_to_national"], _number(r["score"])))
    spending = {}
    for r in sorted(rows["medicare_spending"], key=lambda r: -r["source_line"]):
        spending[r["facility_id"].zfill(6)] = _number(r["score"])
    found = jobs.hospital_profiles(spark, data_dir).collect()
    listing = {r["facility_id"]: r for r in jobs.hospital_info_upsert(spark, data_dir).collect()}
    assert len(found) == len(listing)
    for r in found:
        key = r["facility_id"]
        assert all(r[c] == listing[key][c] for c in ("hospital_name", "state", "hospital_overall_rating"))
        assert r["mspb_score"] == spending.get(key)
        for name, entries in lists.items():
            assert [tuple(e) for e in r[name]] == _sorted(entries[key]), (key, name)


def test_missing_and_empty_extracts_fail_and_the_others_are_judged(spark):
    """The rows are made up."""
    listing = spark.createDataFrame([("1", "4"), ("2", "5")], "facility_id string, hospital_overall_rating string")
    least = {"hospital_general_info": 2, "medicare_spending": 1, "readmissions": 1}
    gate = intake.gate_raw_extracts(spark, {"hospital_general_info": listing, "readmissions": listing.limit(0)}, least)
    assert sorted(tuple(r) for r in gate.collect()) == [
        ("hospital_general_info", 2, 0, 0, 0, "PASS", False),
        ("medicare_spending", 0, 0, 0, 0, "FAIL", False),
        ("readmissions", 0, 0, 0, 0, "FAIL", False),
    ]
    with pytest.raises(intake.RejectedExtractsError, match="medicare_spending, readmissions"):
        intake.require_admitted(gate)
    good = intake.gate_raw_extracts(spark, {"hospital_general_info": listing}, {"hospital_general_info": 2})
    assert good.first()["admitted"]
    intake.require_admitted(good)
