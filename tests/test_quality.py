"""Data-quality rules, status rollup and the JSON report."""

from __future__ import annotations

import json
import os

from carepulse.operators.quality import (
    FAIL,
    PASS,
    WARN,
    CheckResult,
    DuplicateRule,
    NullRateRule,
    RangeRule,
    ReferentialRule,
    RowCountRule,
    Suite,
    dataset_status,
    null_rates,
    overall_status,
    range_checks,
    referential_check,
    results_frame,
    run_suite,
    status_rollup,
)
from carepulse.sources.report import write_report


def _statuses(results):
    return [(r.check, r.status) for r in results]


def test_status_rollup_rules():
    assert overall_status([]) == PASS
    assert overall_status([CheckResult("d", "c", FAIL, "")]) == FAIL
    assert dataset_status([CheckResult("d", "a", FAIL, ""), CheckResult("d", "b", WARN, "")]) == FAIL
    # warnings never fail the run
    assert overall_status([CheckResult("d", "a", WARN, "")]) == PASS


def _check(df, rule, **parents):
    """The one result of one rule."""
    (result,) = run_suite(df, Suite("checked", [rule]), parents=parents)
    return result


def test_row_count_includes_the_minimum(spark):
    assert [_check(spark.range(n), RowCountRule(7)).status for n in (6, 7, 8)] == [FAIL, PASS, PASS]


def test_null_rates_warn_above_the_threshold_only(spark):
    # of 8 hospitals, 2 have no rating and 3 no score
    df = spark.createDataFrame([(i, i if i > 1 else None, i if i > 2 else None) for i in range(8)], "id int, rating int, score int")
    results = run_suite(df, Suite("checked", [NullRateRule(0.25)]))
    assert _statuses(results) == [("null_rate_score", WARN)] and "37.5%" in results[0].detail
    rates = {r["column_name"]: r["null_rate"] for r in null_rates(df.limit(0), "empty").collect()}
    assert rates == {"id": 0.0, "rating": 0.0, "score": 0.0}


def test_ranges_count_what_lies_outside_and_ignore_nulls(spark):
    df = spark.createDataFrame([(x, None) for x in (-0.1, 0.0, 40.0, 100.0, 100.5, 900.0, None)], "percent double, unknown double")
    rules = [RangeRule("percent", 0, 100), RangeRule("unknown", 0, 100), RangeRule("absent", 0, 100)]
    assert [(r["out_of_range"], r["status"]) for r in range_checks(df, "t", rules).collect()] == [(3, WARN), (0, PASS), (None, WARN)]


def test_duplicates_count_every_row_of_a_repeated_key(spark):
    df = spark.createDataFrame([("010001", "AMI"), ("010001", "HF")] + [("020001", None)] * 4, "facility string, measure string")
    assert _check(df, DuplicateRule(("facility", "measure"))).status == WARN
    assert _check(df, DuplicateRule(("facility", "measure"))).value == 4
    assert _check(df.distinct(), DuplicateRule(("facility", "measure"))).status == PASS
    assert _check(df, DuplicateRule(("absent",))).status == WARN


def test_no_orphans_among_listed_keys(spark):
    listed = spark.createDataFrame([(f"{i:06d}",) for i in range(9)], "id string")
    assert _check(listed.limit(4).toDF("facility"), ReferentialRule("facility", "listing", "id"), listing=listed).status == PASS


def test_referential_integrity_five_percent_warns_and_nulls_ignored(spark):
    child = spark.createDataFrame([(f"k{i}",) for i in range(20)] + [(None,)], "fk string")
    parent = spark.createDataFrame([(f"k{i}",) for i in range(19)], "pk string")
    row = referential_check(child, "fk", parent, "pk", "p").first()
    assert (row["child_keys"], row["orphan_keys"], row["orphan_pct"], row["status"]) == (20, 1, 5.0, WARN)
    empty = spark.createDataFrame([], "fk string")
    row = referential_check(empty, "fk", parent, "pk", "p").first()
    assert (row["child_keys"], row["orphan_pct"], row["status"]) == (0, 0.0, PASS)


def test_report_document(spark, scratch_root):
    results = [
        CheckResult("a", "row_count", PASS, "ok", 1.0),
        CheckResult("a", "duplicates", WARN, "dup", 2.0),
        CheckResult("b", "row_count", FAIL, "few", 3.0),
    ]
    frame = results_frame(spark, results)
    path = os.path.join(scratch_root, "report-test")
    write_report(frame, path)
    text = spark.read.text(path).first()["value"]
    doc = json.loads(text)
    assert doc["overall_status"] == FAIL
    assert list(doc["datasets"]) == ["a", "b"]
    assert doc["datasets"]["a"]["status"] == WARN
    assert [c["check"] for c in doc["datasets"]["a"]["checks"]] == ["row_count", "duplicates"]
    assert doc["datasets"]["b"]["checks"][0] == {"check": "row_count", "status": FAIL, "detail": "few"}
    rolled = {r["dataset"]: r["status"] for r in status_rollup(frame).collect()}
    assert rolled == {"a": WARN, "b": FAIL}
