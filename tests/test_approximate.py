"""Approximate and sampled timely-care queries against exact brute force."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carepulse.functions.parsing import is_decimal_text, pad_identifier, parse_decimal
from carepulse.plans import jobs, timely


def _timely(spark, folder):
    return spark.read.parquet(os.path.join(folder, "timely_effective_care.parquet"))


def test_approx_facilities_within_bounds(spark, sf_medium):
    raw = _timely(spark, sf_medium)
    exact = {
        (r["measure_id"], r["end_date"]): (r["rows"], r["n"])
        for r in raw.groupBy("measure_id", "end_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(pad_identifier("facility_id")).alias("n"))
        .collect()
    }
    approx = jobs.approx_facilities_per_measure(spark, sf_medium).collect()
    assert len(approx) == len(exact)
    for r in approx:
        rows, n = exact[(r["measure_id"], r["end_date"])]
        assert r["rows"] == rows
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(r["approx_hospitals"] - n) <= allowed


def test_approx_quantiles_rank_error(spark, sf_medium):
    raw = _timely(spark, sf_medium)
    values = raw.where(is_decimal_text("score")).select("measure_id", parse_decimal("score").alias("v"))
    by_measure: dict[str, list[float]] = {}
    for r in values.collect():
        by_measure.setdefault(r["measure_id"], []).append(r["v"])
    for r in jobs.approx_score_quantiles(spark, sf_medium).collect():
        vals = sorted(by_measure[r["measure_id"]])
        n = len(vals)
        assert r["values"] == n
        for target, got in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            assert got in vals
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            # some rank of the returned value lies within 1% of n of the target rank
            assert lo - 0.01 * n <= target * n <= hi + 0.01 * n


def test_hot_facility_detection_finds_the_hot_id_only(spark, sf_medium):
    raw = _timely(spark, sf_medium)
    total = raw.count()
    counts = raw.groupBy(pad_identifier("facility_id").alias("id")).count().collect()
    found = {r["facility_id"]: r for r in jobs.hot_facility_detection(spark, sf_medium).collect()}
    for r in counts:
        share = r["count"] / total
        if share >= 0.02:
            assert r["id"] in found
            assert abs(found[r["id"]]["approx_rows"] - r["count"]) <= 0.005 * total
        if share < 0.01:
            assert r["id"] not in found


def test_sampled_means_are_a_sample(spark, sf_medium):
    raw = _timely(spark, sf_medium)
    total = raw.count()
    a = timely.sampled_score_means(raw, fraction=0.01, seed=1).collect()
    b = timely.sampled_score_means(raw, fraction=0.01, seed=2).collect()
    sampled = sum(r["sampled_rows"] for r in a)
    # a Bernoulli(0.01) sample of the table: well within five standard deviations
    assert abs(sampled - 0.01 * total) <= 5 * (total * 0.01 * 0.99) ** 0.5
    assert {r["measure_id"]: r["sampled_rows"] for r in a} != {r["measure_id"]: r["sampled_rows"] for r in b}


def test_sampled_means_converge_on_a_large_measure(spark):
    # made-up numeric scores for the test: 400,000 rows of one measure
    df = spark.range(400_000).select(
        F.lit("M").alias("measure_id"), (F.col("id") % 100).cast("string").alias("score")
    )
    est = timely.sampled_score_means(df, fraction=0.01, seed=7).first()
    assert abs(est["est_mean_score"] - 49.5) <= 0.05 * 49.5
