"""Column helpers: id padding, numeric parsing, flags, lookups, rounding, labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carepulse.functions import (
    hhs_region,
    landed_late,
    membership_flag,
    ownership_category,
    pad_identifier,
    parse_decimal,
    parse_extract_date,
    percent_half_up,
    quality_tier,
    round_half_even,
    round_half_up,
    exact_mean,
    rounded_mean,
    rounded_value,
    threshold_flag,
    yes_flag,
)
from carepulse.functions.lookups import OWNERSHIP_CATEGORIES


def _one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "raw, expected",
    [("10001", "010001"), ("010001", "010001"), ("1234567", "1234567"), ("1014F", "01014F"), ("7", "000007"),
     (None, None), ("", "000000")],
)
def test_pad_identifier(spark, raw, expected):
    assert _one(spark, pad_identifier, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1.5", 1.5),
        ("42", 42.0),
        ("0.9790", 0.979),
        ("-3", -3.0),
        (".5", 0.5),
        ("7.", 7.0),
        ("Not Available", None),
        ("N/A", None),
        ("Too Few to Report", None),
        ("NaN", None),
        ("1,234", None),
        ("1d", None),
        ("1_000", None),
        ("1e3", None),
        (" 42", None),
        ("42 ", None),
        ("42\n", None),
        ("4\n2", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_decimal_only_accepts_whole_decimal_numbers(spark, raw, expected):
    assert _one(spark, parse_decimal, raw) == expected


@pytest.mark.parametrize("raw, expected", [("Yes", True), ("YES", True), ("yes", True), ("No", False),
                                           ("Yes ", False), (None, False)])
def test_yes_flag(spark, raw, expected):
    assert _one(spark, yes_flag, raw) is expected


@pytest.mark.parametrize("value, expected", [(1.0, False), (1.0001, True), (0.5, False), (None, False)])
def test_threshold_flag_is_strict_and_null_false(spark, value, expected):
    assert _one(spark, threshold_flag, value, "double") is expected


def test_membership_flag(spark):
    assert _one(spark, lambda c: membership_flag(c, ["A", "B"]), "A") is True
    assert _one(spark, lambda c: membership_flag(c, ["A", "B"]), "C") is False
    assert _one(spark, lambda c: membership_flag(c, ["A", "B"]), None) is False


def test_regions_of_states_and_territories(spark):
    expected = {"ME": "Region 1", "PR": "Region 2", "DC": "Region 3", "TX": "Region 6", "GU": "Region 9", "AK": "Region 10", "tx": None, "": None}
    for code, region in expected.items():
        assert _one(spark, hhs_region, code) == region


def test_unmapped_state_and_null_get_no_region(spark):
    assert _one(spark, hhs_region, "MP") is None
    assert _one(spark, hhs_region, None) is None


def test_ownership_categories(spark):
    assert set(OWNERSHIP_CATEGORIES.values()) == {"Government", "Non-Profit", "For-Profit", "Tribal", "Physician-Owned"}
    assert _one(spark, ownership_category, "Proprietary") == "For-Profit"
    # matching is exact: case and trailing blanks matter
    assert _one(spark, ownership_category, "proprietary") is None
    assert _one(spark, ownership_category, "Proprietary ") is None
    assert _one(spark, ownership_category, "Unknown") is None


@pytest.mark.parametrize(
    "stars, tier",
    [(0.0, "Below Average"), (1.0, "Below Average"), (2.0, "Below Average"), (2.5, "Average"), (3.0, "Average"),
     (4.0, "Above Average"), (5.0, "Excellent"), (-1.0, None), (6.0, None), (None, None)],
)
def test_quality_tier_bins(spark, stars, tier):
    assert _one(spark, quality_tier, stars, "double") == tier


def test_rounding_modes_differ_at_ties(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (1 / 32,)], "x double")
    rows = df.select(round_half_even("x", 2).alias("even"), round_half_up("x", 2).alias("up"),
                     round_half_even("x", 4).alias("even4")).collect()
    assert [r["even"] for r in rows[:1]] == [0.12]
    assert [r["up"] for r in rows[:1]] == [0.13]
    assert rows[2]["even4"] == 0.0312


def test_rounded_mean_is_exact_at_ties(spark):
    # eight values with mean 1.00625 exactly: half-up gives 1.0063, half-even 1.0062
    values = [0.89, 0.95, 0.98, 1.0, 1.02, 1.05, 1.02, 1.14]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = df.agg(rounded_mean("x", 4).alias("up"), rounded_mean("x", 4, half_even=True).alias("even")).first()
    assert row["up"] == 1.0063
    assert row["even"] == 1.0062


@pytest.mark.parametrize("num, den, expected", [(1, 8, 12.5), (1, 16, 6.3), (2, 3, 66.7), (1, 3, 33.3),
                                                (0, 5, 0.0), (3, 0, None), (5, 5, 100.0)])
def test_percent_half_up(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(percent_half_up("n", "d", 1).alias("p")).first()["p"] == expected


def test_parse_extract_date_and_lateness(spark):
    df = spark.createDataFrame(
        [("12/31/2024", "2025-06-29 00:00:00"), ("12/31/2024", "2025-06-29 00:00:01"),
         ("12/31/2024\n", "2025-01-01 00:00:00"),
         ("13/45/2024", "2025-01-01 00:00:00"), ("2024-12-31", "2025-01-01 00:00:00"), (None, None)],
        "end_date string, landed string",
    ).withColumn("landed_at", F.to_timestamp("landed"))
    rows = df.select(parse_extract_date("end_date").alias("d"), landed_late("end_date", "landed_at").alias("late")).collect()
    assert str(rows[0]["d"]) == "2024-12-31"
    # exactly 180 days after the period end is on time; one second more is late
    assert rows[0]["late"] is False
    assert rows[1]["late"] is True
    assert rows[2]["d"] is None and rows[3]["d"] is None and rows[4]["d"] is None and rows[5]["d"] is None


def test_means_survive_numbers_too_large_for_decimals(spark):
    df = spark.createDataFrame([("large", 1e24), ("large", 3e24), ("exact", 1.005), ("exact", 1.0050), ("none", None)], "k string, x double")
    means = {r["k"]: (r["m"], r["r"]) for r in df.groupBy("k").agg(exact_mean("x").alias("m"), rounded_mean("x", 2).alias("r")).collect()}
    assert means == {"large": (2e24, 2e24), "exact": (1.005, 1.01), "none": (None, None)}
    assert {r["v"] for r in df.select(rounded_value("x", 2).alias("v")).collect()} == {1e24, 3e24, 1.01, None}
