"""The analytical queries behind the quality dashboard.

Each query is a function of the hospital master (and, for two of them, the
readmissions detail) returning a DataFrame.  Percentages and ratios follow
SQL conventions: rounding half away from zero, null group keys kept as their
own group, sums over no values null.  Means that are rounded are computed
exactly (see ``functions.rounding``) so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.labels import SPENDING_QUARTILE_LABELS, case_label
from carepulse.functions.lookups import literal_map
from carepulse.functions.rounding import (
    EXACT_DECIMAL,
    percent_half_up,
    round_half_up,
    rounded_mean,
    rounded_value,
)
from carepulse.operators.relational import distinct_count_by, share_of_group
from carepulse.operators.tiles import global_ntile
from carepulse.plans.master import MASTER_COLUMNS
from carepulse.session import reliable_checkpoint

# Ratio at or above which readmissions count as high in the quadrant label.
HIGH_READMISSION_RATIO = 1.0

# Spending ratio above which a hospital counts as above the national median.
SPENDING_MEDIAN_RATIO = 1.0

TOP_HOSPITALS_COLUMNS = [
    "facility_id",
    "hospital_name",
    "city",
    "state",
    "hospital_type",
    "ownership_category",
    "star_rating",
    "avg_excess_readmission_ratio",
    "readmission_rate",
    "mspb_score",
    "performance_quadrant",
]

QUARTILE_COLUMNS = [
    "facility_id",
    "hospital_name",
    "state",
    "star_rating",
    "mspb_score",
    "avg_excess_readmission_ratio",
    "ownership_category",
    "hospital_type",
]


def performance_quadrant(stars: str = "star_rating", ratio: str = "avg_excess_readmission_ratio"):
    """Quality/readmission quadrant label; a null ratio is mixed performance."""
    s, r = F.col(stars), F.col(ratio)
    hi = HIGH_READMISSION_RATIO
    return case_label(
        [
            ((s >= 4) & (r < hi), "High Quality / Low Readmissions"),
            ((s >= 4) & (r >= hi), "High Quality / High Readmissions"),
            ((s < 3) & (r >= hi), "Low Quality / High Readmissions"),
        ],
        default="Mixed Performance",
    )


def top_hospitals(master: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` rated hospitals by stars, then lowest mean ratio (nulls last).

    Planned as a distributed top-k: each task keeps its own best ``k`` rows.
    """
    rows = master.where(F.col("star_rating").isNotNull()).withColumn(
        "performance_quadrant", performance_quadrant()
    )
    rest = [c for c in TOP_HOSPITALS_COLUMNS if c not in
            ("star_rating", "avg_excess_readmission_ratio", "facility_id")]
    order = [
        F.col("star_rating").desc_nulls_last(),
        F.col("avg_excess_readmission_ratio").asc_nulls_last(),
        F.col("facility_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in rest],
    ]
    return rows.select(*TOP_HOSPITALS_COLUMNS).orderBy(*order).limit(k)


def rating_by_ownership(master: DataFrame) -> DataFrame:
    """Star-rating distribution within each ownership category, with each
    cell's percentage of its category (1 place)."""
    rated = master.where(F.col("ownership_category").isNotNull() & F.col("star_rating").isNotNull())
    cells = share_of_group(rated, ["ownership_category"], ["star_rating"], "hospital_count")
    return cells.select(
        "ownership_category",
        "star_rating",
        "hospital_count",
        percent_half_up(F.col("hospital_count"), F.col("_group_total"), 1).alias("pct_of_ownership_type"),
    ).orderBy("ownership_category", "star_rating")


def tier_by_region(master: DataFrame) -> DataFrame:
    """Quality-tier breakdown per HHS region with mean readmission percent
    (2 places) and mean spending ratio (4 places)."""
    return (
        master.where(F.col("hhs_region").isNotNull())
        .groupBy("hhs_region", "quality_tier")
        .agg(
            F.count(F.lit(1)).alias("hospital_count"),
            rounded_mean("readmission_rate", 2, times=100).alias("avg_readmission_pct"),
            rounded_mean("mspb_score", 4).alias("avg_spending_ratio"),
        )
        .orderBy(F.col("hhs_region").asc_nulls_last(), F.col("quality_tier").asc_nulls_last())
    )


def penalty_by_state(master: DataFrame) -> DataFrame:
    """Share of hospitals penalized per state among hospitals whose penalty
    flag is known, highest rate first."""
    return (
        master.where(F.col("is_penalized").isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("total_hospitals"),
            F.count_if(F.col("is_penalized")).alias("penalized_count"),
            rounded_mean("avg_excess_readmission_ratio", 4).alias("avg_err"),
            F.sum("total_discharges").alias("total_state_discharges"),
        )
        .withColumn("penalty_rate_pct", percent_half_up("penalized_count", "total_hospitals", 1))
        .select(
            "state",
            "total_hospitals",
            "penalized_count",
            "penalty_rate_pct",
            "avg_err",
            "total_state_discharges",
        )
        .orderBy(F.col("penalty_rate_pct").desc_nulls_first(), F.col("state").asc_nulls_last())
    )


# Percentiles are interpolated on values scaled by 10**10 and rounded to
# integers, so for any ratio with up to ten decimals the interpolation is exact
# (integers below 2**53 plus quarter steps) and so is the rounding to four
# places.
_RATIO_SCALE = 1e10
_TO_FOUR_PLACES = 1e6


def _scaled_percentiles(c: str, levels: list[float]):
    scaled = F.round(F.col(c) * F.lit(_RATIO_SCALE), 0)
    return F.percentile(scaled, levels)


def _four_places(q):
    return F.round(q / F.lit(_TO_FOUR_PLACES), 0) / F.lit(1e4)


def readmissions_by_condition(detail: DataFrame) -> DataFrame:
    """Excess-ratio distribution and pooled readmission rate per condition,
    over readmission rows that have a ratio; highest mean ratio first.

    The rows' few columns are written once and feed both aggregations."""
    used = ["measure_name", "facility_id", "excess_readmission_ratio", "number_of_readmissions", "number_of_discharges"]
    rows = reliable_checkpoint(detail.where(F.col("excess_readmission_ratio").isNotNull()).select(*used))
    reporting = distinct_count_by(rows, ["measure_name"], "facility_id", "hospitals_reporting")
    stats = (
        rows.groupBy("measure_name")
        .agg(
            rounded_mean("excess_readmission_ratio", 4).alias("avg_err"),
            _scaled_percentiles("excess_readmission_ratio", [0.25, 0.5, 0.75]).alias("_q"),
            F.sum("number_of_readmissions").alias("total_readmissions"),
            F.sum("number_of_discharges").alias("total_discharges"),
        )
    )
    stats = stats.join(reporting, on=stats["measure_name"].eqNullSafe(reporting["measure_name"]), how="left").select(
        stats["*"], F.coalesce(reporting["hospitals_reporting"], F.lit(0)).alias("hospitals_reporting")
    )
    return stats.select(
        "measure_name",
        "hospitals_reporting",
        "avg_err",
        _four_places(F.col("_q")[0]).alias("p25_err"),
        _four_places(F.col("_q")[1]).alias("median_err"),
        _four_places(F.col("_q")[2]).alias("p75_err"),
        "total_readmissions",
        "total_discharges",
        round_half_up(
            F.try_divide(F.col("total_readmissions") * 100, F.col("total_discharges")), 2
        ).alias("raw_readmission_rate_pct"),
    ).orderBy(F.col("avg_err").desc_nulls_first(), F.col("measure_name").asc_nulls_last())


def chronic_high_readmitters(detail: DataFrame, master: DataFrame, k: int = 25) -> DataFrame:
    """Hospitals with at least four reported ratios, every one above 1.0;
    the ``k`` with the highest mean ratio.

    Readmission rows are first reduced to one partial row per facility, so
    the join to the master is at facility grain.  A master row listed twice
    matches twice and so doubles its group's counts, as a row-level join
    would.
    """
    ratio = F.col("excess_readmission_ratio")
    exact = ratio.try_cast(EXACT_DECIMAL)
    per_facility = (
        detail.where(ratio.isNotNull() & F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(ratio > 1.0).alias("_above"),
            F.sum(exact).alias("_sum"),
            F.sum(ratio).alias("_plain"),
            F.count_if(exact.isNull()).alias("_large"),
            F.max(ratio).alias("_max"),
        )
    )
    grouped = (
        per_facility.join(
            master.select("facility_id", "hospital_name", "state", "ownership_category"),
            on="facility_id",
            how="inner",
        )
        .groupBy("facility_id", "hospital_name", "state", "ownership_category")
        .agg(
            F.sum("_n").alias("conditions_reported"),
            F.sum("_above").alias("conditions_above_expected"),
            F.when(F.sum("_large") == 0, F.round(F.sum("_sum") / F.sum("_n"), 4).cast("double"))
            .otherwise(F.sum("_plain") / F.sum("_n"))
            .alias("_mean"),
            F.max("_max").alias("_worst"),
        )
        .where((F.col("conditions_reported") >= 4) & (F.col("conditions_above_expected") == F.col("conditions_reported")))
    )
    result = grouped.select(
        "facility_id",
        "hospital_name",
        "state",
        "ownership_category",
        F.col("conditions_reported").cast("long").alias("conditions_reported"),
        F.col("conditions_above_expected").cast("long").alias("conditions_above_expected"),
        F.col("_mean").alias("avg_err_all_conditions"),
        rounded_value("_worst", 4).alias("worst_err"),
    )
    return result.orderBy(
        F.col("avg_err_all_conditions").desc_nulls_first(),
        *[F.col(c).asc_nulls_last() for c in ("facility_id", "hospital_name", "state", "ownership_category")],
    ).limit(k)


def spending_by_state(master: DataFrame) -> DataFrame:
    """Spending-ratio statistics per state over scored hospitals and the
    share above the national median; highest mean first."""
    score = F.col("mspb_score")
    return (
        master.where(score.isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("hospitals"),
            rounded_mean("mspb_score", 4).alias("avg_mspb"),
            rounded_value(F.min(score), 4).alias("min_mspb"),
            rounded_value(F.max(score), 4).alias("max_mspb"),
            F.count_if(score > SPENDING_MEDIAN_RATIO).alias("above_median_count"),
        )
        .withColumn("pct_above_median", percent_half_up("above_median_count", "hospitals", 1))
        .orderBy(F.col("avg_mspb").desc_nulls_first(), F.col("state").asc_nulls_last())
    )


def _asc(cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def cost_quality_quartiles(master: DataFrame) -> DataFrame:
    """Spending quartile (by ratio, ascending) and quality quartile (by
    stars, descending) of every hospital with both values.

    Both quartiles are equal-count tiles over the whole selection, computed
    without a single-partition window (see ``operators.tiles``).
    """
    rows = master.where(F.col("star_rating").isNotNull() & F.col("mspb_score").isNotNull()).select(
        *QUARTILE_COLUMNS
    )
    others = [c for c in QUARTILE_COLUMNS if c != "facility_id"]
    spend_order = [F.col("mspb_score").asc_nulls_last(), *_asc(["facility_id"]),
                   *_asc([c for c in others if c != "mspb_score"])]
    tiled = global_ntile(rows, 4, spend_order, "spending_quartile")
    quality_order = [F.col("star_rating").desc_nulls_last(), *_asc(["facility_id"]),
                     *_asc([c for c in others if c != "star_rating"]),
                     F.col("spending_quartile").asc_nulls_last()]
    tiled = global_ntile(tiled, 4, quality_order, "quality_quartile")
    return tiled.select(*QUARTILE_COLUMNS, "spending_quartile", "quality_quartile")


def spending_quartile_summary(master: DataFrame) -> DataFrame:
    """Outcomes per spending quartile: all scored hospitals are tiled first,
    then unrated ones are dropped and each quartile summarised."""
    scored = master.where(F.col("mspb_score").isNotNull())
    rest = [c for c in MASTER_COLUMNS if c not in ("mspb_score", "facility_id", "star_rating")]
    order = [
        F.col("mspb_score").asc_nulls_last(),
        *_asc(["facility_id", "star_rating"]),
        *_asc([c for c in rest if c in master.columns]),
    ]
    tiled = global_ntile(scored, 4, order, "spending_quartile")
    return (
        tiled.where(F.col("star_rating").isNotNull())
        .groupBy("spending_quartile")
        .agg(
            F.count(F.lit(1)).alias("hospital_count"),
            rounded_mean("mspb_score", 4).alias("avg_mspb"),
            rounded_mean("star_rating", 2).alias("avg_star_rating"),
            rounded_mean("avg_excess_readmission_ratio", 4).alias("avg_err"),
            rounded_mean("readmission_rate", 2, times=100).alias("avg_readmission_pct"),
        )
        .withColumn(
            "quartile_label",
            F.try_element_at(literal_map(SPENDING_QUARTILE_LABELS), F.col("spending_quartile")),
        )
        .select(
            "spending_quartile",
            "quartile_label",
            "hospital_count",
            "avg_mspb",
            "avg_star_rating",
            "avg_err",
            "avg_readmission_pct",
        )
        .orderBy("spending_quartile")
    )


def ownership_summary(master: DataFrame) -> DataFrame:
    """Performance per ownership category; unknown penalty flags count as
    not penalized.  Highest mean stars first."""
    return (
        master.where(F.col("ownership_category").isNotNull())
        .groupBy("ownership_category")
        .agg(
            F.count(F.lit(1)).alias("hospitals"),
            rounded_mean("star_rating", 2).alias("avg_stars"),
            rounded_mean("mspb_score", 4).alias("avg_spending"),
            rounded_mean("avg_excess_readmission_ratio", 4).alias("avg_readmission_ratio"),
            F.count_if(F.coalesce(F.col("is_penalized"), F.lit(False))).alias("_penalized"),
            F.sum("total_discharges").alias("total_discharges"),
        )
        .withColumn("penalty_rate", percent_half_up("_penalized", "hospitals", 1))
        .select(
            "ownership_category",
            "hospitals",
            "avg_stars",
            "avg_spending",
            "avg_readmission_ratio",
            "penalty_rate",
            "total_discharges",
        )
        .orderBy(F.col("avg_stars").desc_nulls_first(), F.col("ownership_category").asc_nulls_last())
    )
