"""Cleaning transforms: one raw extract in, one typed table out.

Every transform keeps one row per input row (repeats included), pads
facility ids back to six characters, parses numeric text without ever
raising, and derives the flags and labels the dashboard needs.  All work is
column expressions over the scan, so each transform is a single pipelined
stage with no shuffle, except the per-hospital penalty flag of the
readmissions table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.lookups import KEY_MEASURES, hhs_region, map_lookup, ownership_category
from carepulse.functions.parsing import (
    membership_flag,
    pad_identifier,
    parse_decimal,
    threshold_flag,
    yes_flag,
)
from carepulse.operators.relational import attach_group_flag, require_columns, select_available

# Columns of the cleaned hospital listing, in output order.
HOSPITAL_COLUMNS = [
    "facility_id",
    "hospital_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county_name",
    "phone_number",
    "hospital_type",
    "hospital_ownership",
    "ownership_category",
    "hhs_region",
    "has_emergency",
    "star_rating",
]

# Numeric measures of a readmission row, parsed in place.
READMISSION_MEASURES = [
    "excess_readmission_ratio",
    "predicted_readmission_rate",
    "expected_readmission_rate",
    "number_of_readmissions",
    "number_of_discharges",
]

# Numeric text columns of a complications-and-deaths row and their parsed names.
COMPLICATION_MEASURES = {
    "score": "score_numeric",
    "lower_estimate": "lower_numeric",
    "higher_estimate": "higher_numeric",
    "denominator": "denominator_numeric",
}

# Excess readmission ratios above this value mean excess readmissions.
EXCESS_RATIO_THRESHOLD = 1.0

# Spending ratios are published relative to the national median, so a ratio
# above 1.0 is above the median.
SPENDING_MEDIAN_RATIO = 1.0


def _pad_key(df: DataFrame, key: str = "facility_id") -> DataFrame:
    require_columns(df, [key])
    return df.withColumn(key, pad_identifier(key))


def clean_hospitals(raw: DataFrame) -> DataFrame:
    """Clean the hospital listing.

    Adds ``star_rating`` (numeric overall rating), ``ownership_category``,
    ``hhs_region`` and ``has_emergency``; keeps the listing's descriptive
    columns that are present.  Derivations whose source column is absent are
    skipped, except the rating, which is required.
    """
    require_columns(raw, ["facility_id", "hospital_overall_rating"], "hospital listing")
    df = _pad_key(raw)
    derived = {"star_rating": parse_decimal("hospital_overall_rating")}
    if "hospital_ownership" in df.columns:
        derived["ownership_category"] = ownership_category("hospital_ownership")
    if "state" in df.columns:
        derived["hhs_region"] = hhs_region("state")
    if "emergency_services" in df.columns:
        derived["has_emergency"] = yes_flag("emergency_services")
    return select_available(df.withColumns(derived), HOSPITAL_COLUMNS)


def parsed_readmissions(raw: DataFrame) -> DataFrame:
    """Readmission rows with the five measures parsed in place and
    ``has_excess_readmissions`` (ratio above 1.0), row by row without a shuffle."""
    require_columns(raw, ["facility_id", "excess_readmission_ratio"], "readmissions")
    df = _pad_key(raw)
    parsed = {c: parse_decimal(c) for c in READMISSION_MEASURES if c in df.columns}
    return df.withColumns(parsed).withColumn(
        "has_excess_readmissions",
        threshold_flag("excess_readmission_ratio", EXCESS_RATIO_THRESHOLD),
    )


def clean_readmissions(raw: DataFrame) -> DataFrame:
    """Clean readmission rows into the readmissions detail table.

    Adds ``is_penalized`` (any row of the same hospital has excess
    readmissions) to the parsed rows.  Every input column passes through.
    """
    df = parsed_readmissions(raw)
    columns = df.columns + ["is_penalized"]
    flagged = attach_group_flag(df, "facility_id", "has_excess_readmissions", "is_penalized")
    return flagged.select(*columns)


def clean_timely_care(raw: DataFrame) -> DataFrame:
    """Clean timely-and-effective-care rows.

    Adds ``score_numeric``, ``measure_description`` (for the key measures)
    and ``is_key_measure``; the text ``score`` and all other columns pass
    through.
    """
    require_columns(raw, ["facility_id", "measure_id", "score"], "timely care")
    return _pad_key(raw).withColumns(
        {
            "score_numeric": parse_decimal("score"),
            "measure_description": map_lookup("measure_id", KEY_MEASURES),
            "is_key_measure": membership_flag("measure_id", KEY_MEASURES.keys()),
        }
    )


def clean_spending(raw: DataFrame) -> DataFrame:
    """Clean spending rows: ``mspb_score`` and ``above_national_median``.

    The flag compares with the constant 1.0 (the published ratio is already
    relative to the national median); no median is computed.
    """
    require_columns(raw, ["facility_id", "score"], "spending")
    df = _pad_key(raw).withColumn("mspb_score", parse_decimal("score"))
    return df.withColumn(
        "above_national_median", threshold_flag("mspb_score", SPENDING_MEDIAN_RATIO)
    )


def clean_complications(raw: DataFrame) -> DataFrame:
    """Clean complications-and-deaths rows: parsed score, interval and
    denominator, and ``is_mortality`` for the 30-day mortality measures."""
    require_columns(raw, ["facility_id", "measure_id"], "complications")
    df = _pad_key(raw)
    parsed = {out: parse_decimal(src) for src, out in COMPLICATION_MEASURES.items() if src in df.columns}
    return df.withColumns(parsed).withColumn(
        "is_mortality", F.coalesce(F.col("measure_id").startswith("MORT_"), F.lit(False))
    )
