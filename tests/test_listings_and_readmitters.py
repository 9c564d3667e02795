"""Listing history and chronic readmitters on small made-up tables."""

from __future__ import annotations

from datetime import datetime

from carepulse.plans.analytics import chronic_high_readmitters
from carepulse.plans.listings import hospital_info_history, new_hospitals_listed

T = datetime
LISTING = (
    "facility_id string, hospital_name string, state string, hospital_type string, "
    "hospital_ownership string, hospital_overall_rating string, emergency_services string"
)
UPDATES = (
    "release_ts timestamp, facility_id string, hospital_name string, state string, hospital_type string, "
    "hospital_ownership string, hospital_overall_rating string, emergency_services string"
)


def test_history_versions(spark):
    # made-up listing and re-releases for the test
    base = spark.createDataFrame([("10001", "Alpha", "AL", "Acute", "Tribal", "3", "Yes")], LISTING)
    updates = spark.createDataFrame(
        [
            (T(2025, 1, 1), "010001", "Alpha", "AL", "Acute", "Tribal", "3", "Yes"),   # unchanged: no version
            (T(2025, 4, 1), "010001", "Alpha", "AL", "Acute", "Tribal", "4", "Yes"),
            (T(2025, 4, 1), "010001", "Alpha", "AL", "Acute", "Tribal", "4", "Yes"),   # exact repeat
            (T(2025, 7, 1), "010001", "Alpha", "AL", "Acute", "Tribal", "5", "Yes"),
            (T(2025, 7, 1), "010001", "Alpha", "AL", "Acute", "Tribal", "2", "Yes"),   # same time: text order
            (T(2025, 10, 1), "990001", "New", "TX", "Acute", "Physician", None, "No"),
        ],
        UPDATES,
    )
    rows = sorted(
        hospital_info_history(base, updates).collect(),
        key=lambda r: (r["facility_id"], r["valid_from"] or T(1900, 1, 1), r["hospital_overall_rating"] or ""),
    )
    alpha = [(r["valid_from"], r["valid_to"], r["hospital_overall_rating"], r["is_current"]) for r in rows
             if r["facility_id"] == "010001"]
    assert alpha == [
        (None, T(2025, 4, 1), "3", False),
        (T(2025, 4, 1), T(2025, 7, 1), "4", False),
        (T(2025, 7, 1), T(2025, 7, 1), "2", False),
        (T(2025, 7, 1), None, "5", True),
    ]
    new = [r for r in rows if r["facility_id"] == "990001"]
    assert [(r["valid_from"], r["valid_to"], r["is_current"]) for r in new] == [(T(2025, 10, 1), None, True)]
    listed = new_hospitals_listed(base, updates).collect()
    assert [(r["facility_id"], r["releases"]) for r in listed] == [("990001", 1)]


def test_chronic_readmitters_counts_a_repeated_master_row_twice(spark):
    # made-up readmission rows and master rows for the test
    detail = spark.createDataFrame(
        [("000001", m, r) for m, r in (("AMI", 1.1), ("HF", 1.2), ("PN", 1.05), ("COPD", 1.3))]
        + [("000002", m, r) for m, r in (("AMI", 1.1), ("HF", 1.2), ("PN", 0.95), ("COPD", 1.3))]
        + [("000003", m, r) for m, r in (("AMI", 1.4), ("HF", 1.2), ("PN", 1.5))],
        "facility_id string, measure_name string, excess_readmission_ratio double",
    )
    master = spark.createDataFrame(
        [("000001", "One", "AL", "Tribal"), ("000001", "One", "AL", "Tribal"),
         ("000002", "Two", "AK", "Tribal"), ("000003", "Three", "AZ", None)],
        "facility_id string, hospital_name string, state string, ownership_category string",
    )
    rows = chronic_high_readmitters(detail, master).collect()
    assert [(r["facility_id"], r["conditions_reported"], r["conditions_above_expected"]) for r in rows] == [
        ("000001", 8, 8)
    ]
    assert rows[0]["avg_err_all_conditions"] == 1.1625
    assert rows[0]["worst_err"] == 1.3
