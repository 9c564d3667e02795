"""Dashboard queries over a made-up master table, with the rows they must return."""

from __future__ import annotations

import pytest

from carepulse.plans import analytics

MASTER = """facility_id string, state string, hhs_region string, ownership_category string, star_rating double,
    avg_excess_readmission_ratio double, total_discharges double, is_penalized boolean, mspb_score double,
    readmission_rate double, quality_tier string, hospital_name string"""
HOSPITALS = [
    ("000001", "AL", "Region 4", "Non-Profit", 5.0, 0.9, 100.0, False, 0.8, 0.10, "Excellent", "A"),
    ("000002", "AL", "Region 4", "Non-Profit", 3.0, 1.1, 300.0, True, 1.2, 0.20, "Average", "B"),
    ("000003", "AL", "Region 4", "For-Profit", None, None, None, None, 1.0, None, None, "C"),
    ("000004", "TX", "Region 6", "For-Profit", 3.0, 1.3, 50.0, True, 1.1, 0.15, "Average", "D"),
    ("000005", "TX", "Region 6", "Government", 1.0, 1.0, 20.0, False, None, 0.05, "Below Average", "E"),
    ("000006", None, None, None, 4.0, 0.8, 10.0, False, 0.9, 0.10, "Above Average", "F"),
]
EXPECTED = {
    "rating_by_ownership": [
        ("For-Profit", 3.0, 1, 100.0),
        ("Government", 1.0, 1, 100.0),
        ("Non-Profit", 3.0, 1, 50.0),
        ("Non-Profit", 5.0, 1, 50.0),
    ],
    "tier_by_region": [
        ("Region 4", "Average", 1, 20.0, 1.2),
        ("Region 4", "Excellent", 1, 10.0, 0.8),
        ("Region 4", None, 1, None, 1.0),
        ("Region 6", "Average", 1, 15.0, 1.1),
        ("Region 6", "Below Average", 1, 5.0, None),
    ],
    "penalty_by_state": [("AL", 2, 1, 50.0, 1.0, 400.0), ("TX", 2, 1, 50.0, 1.15, 70.0), (None, 1, 0, 0.0, 0.8, 10.0)],
    "spending_by_state": [
        ("TX", 1, 1.1, 1.1, 1.1, 1, 100.0),
        ("AL", 3, 1.0, 0.8, 1.2, 1, 33.3),
        (None, 1, 0.9, 0.9, 0.9, 0, 0.0),
    ],
    "ownership_summary": [
        ("Non-Profit", 2, 4.0, 1.0, 1.0, 50.0, 400.0),
        ("For-Profit", 2, 3.0, 1.05, 1.3, 50.0, 50.0),
        ("Government", 1, 1.0, None, 1.0, 0.0, 20.0),
    ],
    # five scored hospitals: the first quartile takes two; the second has only an unrated one
    "spending_quartile_summary": [(1, 2, 0.85, 4.5, 0.85, 10.0), (3, 1, 1.1, 3.0, 1.3, 15.0), (4, 1, 1.2, 3.0, 1.1, 20.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_dashboard_rows(spark, name):
    found = getattr(analytics, name)(spark.createDataFrame(HOSPITALS, MASTER))
    assert [tuple(r) for r in found.drop("quartile_label").collect()] == EXPECTED[name]


def test_quartiles_of_spending_and_quality(spark):
    columns = [c for c in analytics.QUARTILE_COLUMNS if c not in MASTER]
    master = spark.createDataFrame(HOSPITALS, MASTER).selectExpr("*", *[f"cast(null as string) as {c}" for c in columns])
    found = analytics.cost_quality_quartiles(master)
    rows = {r["facility_id"]: (r["spending_quartile"], r["quality_quartile"]) for r in found.collect()}
    assert rows == {"000001": (1, 1), "000006": (2, 2), "000004": (3, 4), "000002": (4, 3)}


def test_readmissions_by_condition(spark):
    detail = spark.createDataFrame(
        [("a", "AMI", 0.8, 10.0, 100.0), ("a", "AMI", 1.0, 20.0, 200.0), ("b", "AMI", 1.2, 30.0, 300.0), ("c", "AMI", None, 9.0, 9.0), ("a", "HF", 1.5, None, None)],
        "facility_id string, measure_name string, excess_readmission_ratio double, number_of_readmissions double, number_of_discharges double",
    )
    assert [tuple(r) for r in analytics.readmissions_by_condition(detail).collect()] == [
        ("HF", 1, 1.5, 1.5, 1.5, 1.5, None, None, None),
        ("AMI", 2, 1.0, 0.9, 1.0, 1.1, 60.0, 600.0, 10.0),
    ]
