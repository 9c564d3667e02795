"""The hospital master table and the state summary.

The master is built at facility grain: readmission rows are rolled up per
facility and spending rows reduced to the first listing per facility
*before* the joins, so each join is between tables with one row per facility
(on the right) and the listing (on the left).  Adaptive execution picks a
broadcast or a sort-merge join from the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.labels import quality_tier
from carepulse.functions.lookups import hhs_region
from carepulse.functions.rounding import exact_mean, round_half_even, rounded_mean
from carepulse.operators.relational import keep_first, require_columns

# Columns of the hospital master, in output order.
MASTER_COLUMNS = [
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
    "avg_excess_readmission_ratio",
    "max_excess_readmission_ratio",
    "total_discharges",
    "total_readmissions",
    "diagnosis_groups_reported",
    "is_penalized",
    "mspb_score",
    "above_national_median",
    "readmission_rate",
    "quality_tier",
]

# Columns of the state summary, in output order.
STATE_SUMMARY_COLUMNS = [
    "state",
    "hospital_count",
    "avg_star_rating",
    "median_star_rating",
    "pct_penalized",
    "avg_readmission_rate",
    "avg_mspb_score",
    "total_discharges",
    "pct_nonprofit",
    "pct_forprofit",
    "pct_government",
    "hhs_region",
]


def readmission_rollup(detail: DataFrame) -> DataFrame:
    """Per facility: mean and max ratio, summed discharges and readmissions
    (0.0 when all are null), row count and the penalty flag."""
    require_columns(
        detail,
        ["facility_id", "excess_readmission_ratio", "number_of_discharges",
         "number_of_readmissions", "has_excess_readmissions"],
        "readmissions detail",
    )
    return (
        detail.where(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            exact_mean("excess_readmission_ratio").alias("avg_excess_readmission_ratio"),
            F.max("excess_readmission_ratio").alias("max_excess_readmission_ratio"),
            F.coalesce(F.sum("number_of_discharges"), F.lit(0.0)).alias("total_discharges"),
            F.coalesce(F.sum("number_of_readmissions"), F.lit(0.0)).alias("total_readmissions"),
            F.count(F.lit(1)).alias("diagnosis_groups_reported"),
            F.bool_or("has_excess_readmissions").alias("is_penalized"),
        )
    )


def first_spending(spending: DataFrame, order_by: str = "source_line") -> DataFrame:
    """The first spending listing per facility in file order, even when its
    score is unavailable."""
    require_columns(spending, ["facility_id", order_by, "mspb_score", "above_national_median"], "spending")
    return keep_first(
        spending.where(F.col("facility_id").isNotNull()),
        ["facility_id"],
        order_by,
        ["mspb_score", "above_national_median"],
    )


def build_hospital_master(
    hospitals: DataFrame, detail: DataFrame, spending: DataFrame, order_by: str = "source_line"
) -> DataFrame:
    """One row per listing row, enriched with its readmission rollup and its
    first spending listing, plus ``readmission_rate`` (4 places, half-even;
    null for a zero or missing divisor) and ``quality_tier``.

    ``hospitals``, ``detail`` and ``spending`` are the cleaned listing,
    readmissions detail and spending tables.
    """
    master = (
        hospitals.join(readmission_rollup(detail), on="facility_id", how="left")
        .join(first_spending(spending, order_by), on="facility_id", how="left")
        .withColumn(
            "readmission_rate",
            round_half_even(F.try_divide(F.col("total_readmissions"), F.col("total_discharges")), 4),
        )
        .withColumn("quality_tier", quality_tier("star_rating"))
    )
    return master.select(*[c for c in MASTER_COLUMNS if c in master.columns])


def _share_of_rows(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False))) / F.count(F.lit(1))


def build_state_summary(master: DataFrame) -> DataFrame:
    """Per non-null state: counts, ratings, penalty share, readmission rate,
    spending, discharges and ownership shares of the master table.

    Shares of ownership divide by all of the state's rows; the penalty share
    divides by rows whose penalty flag is known.
    """
    category = F.col("ownership_category")
    return (
        master.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("hospital_count"),
            rounded_mean("star_rating", 2, half_even=True).alias("avg_star_rating"),
            F.median("star_rating").alias("median_star_rating"),
            F.avg(F.col("is_penalized").cast("double")).alias("pct_penalized"),
            exact_mean("readmission_rate").alias("avg_readmission_rate"),
            rounded_mean("mspb_score", 4, half_even=True).alias("avg_mspb_score"),
            F.coalesce(F.sum("total_discharges"), F.lit(0.0)).alias("total_discharges"),
            round_half_even(_share_of_rows(category == "Non-Profit"), 4).alias("pct_nonprofit"),
            round_half_even(_share_of_rows(category == "For-Profit"), 4).alias("pct_forprofit"),
            round_half_even(_share_of_rows(category == "Government"), 4).alias("pct_government"),
        )
        .withColumn("hhs_region", hhs_region("state"))
        .select(*STATE_SUMMARY_COLUMNS)
    )
