"""Record linkage and score anomalies on small made-up tables."""

from __future__ import annotations

import statistics
from datetime import datetime

from carepulse.plans.anomalies import score_anomalies
from carepulse.plans.linkage import link_facilities, normalize_name
from carepulse.streaming.sources import TIMELY_SCHEMA

LISTING = "facility_id string, hospital_name string, state string"
FACT = "facility_id string, facility_name string, state string"


def test_normalize_name(spark):
    df = spark.createDataFrame([("  Saint Émile  Hospital, Inc. ",), ("---",), (None,)], "n string")
    assert [r["x"] for r in df.select(normalize_name("n").alias("x")).collect()] == [
        "saint emile hospital inc", None, None
    ]


def test_link_facilities_methods(spark):
    # made-up hospitals and fact records for the test
    listing = spark.createDataFrame(
        [("10001", "Alpha Medical Center", "AL"), ("020002", "Beta Hospital", "AK"),
         ("030003", "Twin Hospital", "AZ"), ("030004", "Twin Hospital", "AZ")],
        LISTING,
    )
    facts = spark.createDataFrame(
        [
            ("10001", "ALPHA MEDICAL CENTER", "AL"),     # id after padding
            ("999999", "Beta  Hospital", "ak"),          # damaged id, unique name and state
            ("888888", "Twin Hospital", "AZ"),           # name shared by two listed hospitals
            ("777777", "Nobody Clinic", "TX"),           # no match at all
            ("777777", "Nobody Clinic", "TX"),
        ],
        FACT,
    )
    rows = {r["source_id"]: r for r in link_facilities(listing, {"readmissions": facts}).collect()}
    assert (rows["10001"]["method"], rows["10001"]["linked_facility_id"]) == ("id", "010001")
    assert (rows["999999"]["method"], rows["999999"]["linked_facility_id"]) == ("name_state", "020002")
    assert (rows["888888"]["method"], rows["888888"]["linked_facility_id"]) == ("ambiguous", None)
    assert (rows["777777"]["method"], rows["777777"]["rows"]) == ("unlinked", 2)


def _modified_z(x, values):
    middle = statistics.median(values)
    off = [abs(v - middle) for v in values]
    if statistics.median(off):
        return 0.6745 * (x - middle) / statistics.median(off)
    return 0.7979 * (x - middle) / statistics.mean(off) if any(off) else None


def _scores(spark, scores):
    """Made-up scores: ``scores[hospital]`` lists one score per quarter."""
    ends = [f"{m:02d}/28/{y}" for y in (2021, 2022) for m in (3, 6, 9, 12)]
    rows = [(h, "H", "TX", "C", "M1", "Measure", str(s), None, None, "01/01/2021", ends[q], datetime(2025, 1, 1))
            for h, own in scores.items() for q, s in enumerate(own)]
    found = score_anomalies(spark.createDataFrame(rows, TIMELY_SCHEMA)).collect()
    return {(r["facility_id"], ends.index(r["end_date"])): r for r in found}


def test_score_anomalies_match_brute_force(spark):
    scores = {f"00000{h}": [base + q % 3 for q in range(6)] for h, base in ((1, 50), (2, 52), (3, 48), (4, 51))}
    scores["000001"][5] = 95
    found = _scores(spark, scores)
    expected = {}
    for h, own in scores.items():
        for q, x in enumerate(own):
            z = [_modified_z(x, own), _modified_z(x, [other[q] for other in scores.values()])]
            if any(v is not None and abs(v) >= 3.5 for v in z):
                expected[h, q] = z
    assert ("000001", 5) in expected and found.keys() == expected.keys()
    for key, (own, peers) in expected.items():
        assert abs(found[key]["z_own"] - own) < 1e-9 and abs(found[key]["z_peer"] - peers) < 1e-9


def test_a_single_outlier_among_equal_scores_is_found(spark):
    scores = {f"{h:06d}": [100] * 6 for h in range(20)}
    scores["000007"][2] = 5
    found = _scores(spark, scores)
    assert list(found) == [("000007", 2)] and found["000007", 2]["anomaly"] == "both"


def test_short_histories_are_judged(spark):
    found = _scores(spark, {"000001": [10, 11, 90]})
    assert {k: (r["anomaly"], r["own_periods"]) for k, r in found.items()} == {("000001", 2): ("own_history", 3)}
