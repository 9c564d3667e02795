"""Further summaries of the processed tables and the complications extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.lookups import READMISSION_CONDITIONS
from carepulse.functions.parsing import pad_identifier
from carepulse.functions.rounding import exact_mean, rounded_mean
from carepulse.operators.relational import share_of_group
from carepulse.operators.sized_join import join_narrow
from carepulse.session import reliable_checkpoint

# Comparison-to-national categories of the complications extract and their
# output columns.
NATIONAL_COMPARISONS = {
    "Better Than the National Rate": "better",
    "No Different Than the National Rate": "no_different",
    "Worse Than the National Rate": "worse",
    "Number of Cases Too Small": "too_small",
    "Not Available": "not_available",
}

WORSE_THAN_NATIONAL = "Worse Than the National Rate"

# Prefix of the 30-day mortality measure ids.
MORTALITY_PREFIX = "MORT_"

# Standardised distance from the condition mean from which a ratio is an outlier.
OUTLIER_Z = 3.0


def _condition_column(condition: str) -> str:
    return "err_" + condition.lower().replace("/", "_")


def readmission_condition_pivot(detail: DataFrame) -> DataFrame:
    """One row per facility with its mean ratio for each condition side by side.

    A conditional aggregation per condition (the pivot values are fixed), so
    the whole pivot is one grouped aggregation.
    """
    ratio = F.col("excess_readmission_ratio")
    aggs = [
        F.avg(F.when(F.col("measure_name") == c, ratio)).alias(_condition_column(c))
        for c in READMISSION_CONDITIONS
    ]
    pivot = detail.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(*aggs)
    cols = [_condition_column(c) for c in READMISSION_CONDITIONS]
    with_ratio = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return pivot.withColumn("conditions_with_ratio", with_ratio.cast("int"))


def region_summary(master: DataFrame) -> DataFrame:
    """Per HHS region: hospitals, mean stars, penalty share, mean spending,
    discharges and the number of states."""
    return (
        master.where(F.col("hhs_region").isNotNull())
        .groupBy("hhs_region")
        .agg(
            F.count(F.lit(1)).alias("hospital_count"),
            rounded_mean("star_rating", 2, half_even=True).alias("avg_star_rating"),
            F.avg(F.col("is_penalized").cast("double")).alias("pct_penalized"),
            rounded_mean("mspb_score", 4, half_even=True).alias("avg_mspb_score"),
            F.coalesce(F.sum("total_discharges"), F.lit(0.0)).alias("total_discharges"),
            F.count_distinct("state").alias("states"),
        )
    )


def hospital_type_summary(master: DataFrame) -> DataFrame:
    """Per hospital type (null its own group): hospitals, rated hospitals,
    mean stars, penalty share and mean spending, unrounded."""
    return master.groupBy("hospital_type").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.count("star_rating").alias("rated"),
        exact_mean("star_rating").alias("avg_stars"),
        F.avg(F.col("is_penalized").cast("double")).alias("penalty_share"),
        exact_mean("mspb_score").alias("avg_mspb"),
    )


def ownership_mix_by_state(master: DataFrame) -> DataFrame:
    """Ownership-category mix per state as counts and percentages.

    The window runs over the (state, category) cells, not over hospitals.
    """
    cells = share_of_group(master.where(F.col("state").isNotNull()), ["state"], ["ownership_category"], "hospitals")
    return cells.select(
        "state", "ownership_category", "hospitals", (F.col("hospitals") * 100.0 / F.col("_group_total")).alias("pct_of_state")
    )


def _pearson(x: str, y: str):
    r = F.corr(x, y)
    zero_var = (F.var_pop(x) == 0) | (F.var_pop(y) == 0)
    return F.when((F.count(F.lit(1)) >= 2) & ~zero_var & ~F.isnan(r), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def cost_quality_correlation(master: DataFrame) -> DataFrame:
    """Pearson correlation of spending ratio and star rating, over all rated
    and scored hospitals (``ALL``) and per ownership category."""
    rows = master.where(F.col("mspb_score").isNotNull() & F.col("star_rating").isNotNull())
    overall = rows.agg(
        F.lit("ALL").alias("ownership_category"),
        F.count(F.lit(1)).alias("hospitals"),
        _pearson("mspb_score", "star_rating").alias("correlation"),
    )
    per_category = (
        rows.where(F.col("ownership_category").isNotNull())
        .groupBy("ownership_category")
        .agg(F.count(F.lit(1)).alias("hospitals"), _pearson("mspb_score", "star_rating").alias("correlation"))
    )
    return overall.unionByName(per_category)


def spending_vs_true_median(master: DataFrame) -> DataFrame:
    """Each scored hospital's spending ratio against the actual median of all
    scored hospitals, next to the published above-median flag.

    The median is a scalar subquery: computed once, then used as a constant
    in the projection (no join).
    """
    median = master.agg(F.median("mspb_score")).scalar()
    scored = master.where(F.col("mspb_score").isNotNull())
    return scored.select(
        "facility_id",
        "mspb_score",
        median.alias("national_median"),
        (F.col("mspb_score") > median).alias("above_true_median"),
        "above_national_median",
    ).withColumn("disagree", ~F.col("above_true_median").eqNullSafe(F.col("above_national_median")))


def err_outliers(detail: DataFrame) -> DataFrame:
    """Hospital-condition rows whose ratio lies at least three population
    standard deviations from the condition's mean.

    Per-condition statistics are a small aggregate joined back on the
    condition, so the rows stay where they are.
    """
    rows = detail.where(F.col("excess_readmission_ratio").isNotNull())
    stats = reliable_checkpoint(rows.groupBy("measure_name").agg(
        F.avg("excess_readmission_ratio").alias("_mean"),
        F.stddev_pop("excess_readmission_ratio").alias("_std"),
    ))
    z = (F.col("excess_readmission_ratio") - F.col("_mean")) / F.col("_std")
    return (
        join_narrow(rows, stats.where(F.col("_std") > 0), "measure_name", "inner")
        .select("facility_id", "measure_name", "excess_readmission_ratio", z.alias("z"))
        .where(F.abs(F.col("z")) >= OUTLIER_Z)
    )


def complications_by_state(complications: DataFrame) -> DataFrame:
    """Per state and complication measure, rows in each comparison-to-national
    category (exact text), plus the rest as ``other``."""
    compared = F.col("compared_to_national")
    counts = [F.count_if(compared == text).alias(name) for text, name in NATIONAL_COMPARISONS.items()]
    known = compared.isin(list(NATIONAL_COMPARISONS))
    return complications.groupBy("state", "measure_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *counts,
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
    )


def mortality_and_penalty(complications: DataFrame, master: DataFrame) -> DataFrame:
    """Penalized hospitals of the master with worse-than-national mortality
    on at least one mortality measure.

    Mortality findings are reduced to one row per facility before the join.
    """
    worse = (
        complications.where(
            F.col("measure_id").startswith(MORTALITY_PREFIX) & (F.col("compared_to_national") == WORSE_THAN_NATIONAL)
        )
        .select(pad_identifier("facility_id").alias("facility_id"), "measure_id")
        .groupBy("facility_id")
        .agg(F.count_distinct("measure_id").alias("worse_mortality_measures"))
    )
    penalized = master.where(F.col("is_penalized")).select(
        "facility_id", "hospital_name", "state", "avg_excess_readmission_ratio"
    )
    return penalized.join(worse, on="facility_id", how="inner").select(
        "facility_id",
        "hospital_name",
        "state",
        F.col("worse_mortality_measures").cast("long"),
        "avg_excess_readmission_ratio",
    )


def avoidable_readmissions(detail: DataFrame) -> DataFrame:
    """Per hospital with excess readmissions, how many there were beyond those expected, and
    the condition with most of them.

    Only conditions with excess readmissions count, so good ones don't offset the others; a
    condition whose discharges or rates are suppressed is counted as unknown.
    """
    excess = F.col("number_of_discharges") * (F.col("predicted_readmission_rate") - F.col("expected_readmission_rate")) / 100
    rows = detail.where("has_excess_readmissions and facility_id is not null").distinct()
    conditions = rows.groupBy("facility_id", "measure_name").agg(F.sum(excess).alias("excess"))
    known = F.col("excess").isNotNull()
    # rounded, so that equal sums stay equal in whatever order they were added up
    most = F.min(F.when(known, F.struct(-F.round("excess", 9), "measure_name")))
    return conditions.groupBy("facility_id").agg(
        F.count("*").cast("int").alias("excess_conditions"),
        F.count_if(~known).cast("int").alias("unknown_conditions"),
        F.sum("excess").alias("excess_readmissions"),
        most["measure_name"].alias("top_condition"),
    )
