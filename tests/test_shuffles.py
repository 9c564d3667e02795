"""Large tables are shuffled as they are, not combined in the memory of the tasks that read them."""

from __future__ import annotations

import re

import pytest

from carepulse.plans import anomalies, jobs, timely


def below_shuffle(df) -> list[str]:
    """The part of the plan below each shuffle by key that was asked for."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(re.match(r"[\s:|+-]*", line)[0]) for line in lines]
    parts = []
    for i, line in enumerate(lines):
        if "REPARTITION_BY_COL" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            parts.append("\n".join(lines[i + 1 : end]))
    return parts


def test_current_scores_take_one_shuffle(spark, sf_small):
    found = timely.timely_latest_scores(jobs.raw(spark, sf_small, "timely_effective_care"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Aggregate" not in below_shuffle(found)[0]


JOBS = ["measure_benchmarks", "score_anomaly_detection", "hospital_profiles", "raw_duplicate_report"]


@pytest.mark.parametrize("name", JOBS)
def test_rows_are_not_combined_before_their_shuffle(spark, sf_small, monkeypatch, name):
    for module in (timely, anomalies):  # the plan would end at a checkpoint
        monkeypatch.setattr(module, "reliable_checkpoint", lambda df: df)
    parts = below_shuffle(getattr(jobs, name)(spark, sf_small))
    assert parts and not any("Aggregate" in part for part in parts)


@pytest.mark.parametrize("name", ["score_anomaly_detection", "hospital_profiles"])
def test_only_needed_columns_of_timely_care_are_shuffled(spark, sf_small, monkeypatch, name):
    monkeypatch.setattr(anomalies, "reliable_checkpoint", lambda df: df)
    parts = [part for part in below_shuffle(getattr(jobs, name)(spark, sf_small)) if "landed_at" in part]
    assert parts and not any(column in part for part in parts for column in ("facility_name", "footnote", "sample"))
