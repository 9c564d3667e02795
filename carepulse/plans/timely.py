"""Timely-and-effective-care analytics.

The timely table is by far the largest extract and is skewed: one facility
can hold a large share of its rows.  Every query here therefore starts from
a grouped aggregation rather than a window over raw rows, and windows only
run over aggregated
rows whose count per partition key is bounded (periods, scores or cells).

A measurement is identified by (padded facility id, measure, start date,
end date).  Re-landed copies and later corrections give several rows per
measurement; the *current* row is the one landed last, ties going to the
greatest score text (nulls last).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.lookups import EDV_CATEGORIES, KEY_MEASURES, hhs_region
from carepulse.functions.parsing import (
    is_decimal_text,
    landed_late,
    pad_identifier,
    parse_decimal,
    parse_extract_date,
)
from carepulse.operators.relational import distinct_count_by, pick_row_per_key, share_of_group
from carepulse.operators.sized_join import join_narrow
from carepulse.session import reliable_checkpoint

MEASUREMENT_KEY = ["facility_id", "measure_id", "start_date", "end_date"]

# Days after the period end beyond which a landed row is late.
LATE_AFTER_DAYS = 180

ED_WAIT_MEASURE = "OP_18b"
ED_VOLUME_MEASURE = "EDV"

# Key measures reported as numbers in the scorecard (EDV is a category).
SCORECARD_NUMERIC = ["OP_18b", "OP_22", "IMM_3", "SEP_1", "OP_23"]


# Columns that break ties between versions landed at the same time with the
# same score, in order; any of them can be carried into the result.
CURRENT_PAYLOAD = ["sample", "footnote", "facility_name", "state"]


def current_measurements(
    raw: DataFrame, payload: Sequence[str] = CURRENT_PAYLOAD, versions: bool = True
) -> DataFrame:
    """One row per measurement: the current version.

    Columns: facility_id, measure_id, start_date, end_date, the ``payload``
    columns, score, landed_at, score_numeric and, with ``versions``, the
    number of rows of the measurement (``versions``, repeats included) and
    its distinct non-null score texts (``distinct_scores``).

    The choice never depends on the payload asked for: ties after landed_at
    and score are always broken by the ``CURRENT_PAYLOAD`` columns, in that
    order, so all queries agree on which row is current.  Columns after the
    last one asked for can't change what is returned, so they are neither
    read nor shuffled.  The version counts need a distinct aggregation and are
    only computed on request.
    """
    used = max((CURRENT_PAYLOAD.index(c) + 1 for c in payload), default=0)
    order = ["landed_at", "score", *CURRENT_PAYLOAD[:used]]
    rows = raw.select(pad_identifier("facility_id").alias("facility_id"), *MEASUREMENT_KEY[1:], *order)
    # Nearly every row is a measurement of its own, so combining rows before
    # the shuffle would hold a whole input split in memory for nothing.  Rows
    # are shuffled once by measurement; all aggregations then run in place.  A
    # facility with a large share of the rows is spread over its measurements.
    counts = [F.count(F.lit(1)).alias("versions"), F.count_distinct("score").alias("distinct_scores")] if versions else []
    best = F.max(F.struct(*order)).alias("_best")
    current = rows.repartition(*MEASUREMENT_KEY).groupBy(*MEASUREMENT_KEY).agg(best, *counts)
    return current.select(
        *MEASUREMENT_KEY,
        *[F.col("_best")[c].alias(c) for c in [*payload, "score", "landed_at"]],
        parse_decimal(F.col("_best.score")).alias("score_numeric"),
        *(["versions", "distinct_scores"] if versions else []),
    )


LATEST_SCORE_COLUMNS = [
    *MEASUREMENT_KEY,
    "score",
    "sample",
    "footnote",
    "landed_at",
    "score_numeric",
    "versions",
    "distinct_scores",
]


def timely_latest_scores(raw: DataFrame) -> DataFrame:
    """The current-version table of timely-care measurements."""
    return current_measurements(raw, ["sample", "footnote"]).select(*LATEST_SCORE_COLUMNS)


def latest_period(raw: DataFrame, measure_id: str):
    """Scalar column: the latest end date (as a date) of a measure.

    Evaluated once as a scalar subquery; the measure filter reaches the scan.
    """
    return (
        raw.where(F.col("measure_id") == measure_id)
        .agg(F.max(parse_extract_date("end_date")))
        .scalar()
    )


def _in_latest_period(raw: DataFrame, measure_id: str) -> DataFrame:
    """Raw rows of a measure in its latest period.

    The period is part of the measurement key, so filtering raw rows first
    gives the same current rows while aggregating only that period.
    """
    return raw.where(
        (F.col("measure_id") == measure_id) & (parse_extract_date("end_date") == latest_period(raw, measure_id))
    )


def _latest_scored(raw: DataFrame, measure_id: str, payload: Sequence[str]) -> DataFrame:
    current = current_measurements(_in_latest_period(raw, measure_id), payload, versions=False)
    return current.where(F.col("score_numeric").isNotNull())


def ed_wait_by_state(raw: DataFrame) -> DataFrame:
    """Emergency-department median wait per state in the latest period."""
    rows = _latest_scored(raw, ED_WAIT_MEASURE, ["state"])
    stats = rows.groupBy("state").agg(
        F.avg("score_numeric").alias("mean_minutes"),
        F.median("score_numeric").alias("median_minutes"),
        F.max("score_numeric").alias("max_minutes"),
    )
    hospitals = distinct_count_by(rows, ["state"], "facility_id", "hospitals")
    return stats.join(hospitals, on=stats["state"].eqNullSafe(hospitals["state"]), how="left").select(
        stats["state"],
        F.coalesce(hospitals["hospitals"], F.lit(0)).alias("hospitals"),
        "mean_minutes",
        "median_minutes",
        "max_minutes",
    )


def ed_wait_top_by_state(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest emergency-department waits per state, latest period.

    A ranking filter on ``row_number`` is planned with a partial group limit
    before the shuffle, so no task receives more than ``k`` rows per state
    from each input partition.
    """
    rows = _latest_scored(raw, ED_WAIT_MEASURE, ["facility_name", "state"]).where(F.col("state").isNotNull())
    order = Window.partitionBy("state").orderBy(
        F.col("score_numeric").desc(), F.col("facility_id").asc(), F.col("start_date").asc()
    )
    ranked = rows.withColumn("wait_rank", F.row_number().over(order))
    return ranked.where(F.col("wait_rank") <= k).select(
        "state", F.col("wait_rank").cast("int"), "facility_id", "facility_name", "score_numeric"
    )


def measure_benchmarks(raw: DataFrame) -> DataFrame:
    """Per measure and period: hospitals reporting, scored rows, exact 10th,
    50th and 90th percentiles and the mean of current scores.

    The memory of a task follows the size of a shuffled partition, not that
    of an input split (see ``current_measurements``).
    """
    rows = reliable_checkpoint(current_measurements(raw, [], versions=False).where(F.col("score_numeric").isNotNull()))
    # The distinct-hospital count is its own small aggregation: mixed into the
    # percentile aggregation it would make Spark keep partial percentile
    # buffers per (measure, period, hospital).
    stats = rows.groupBy("measure_id", "end_date").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile("score_numeric", [0.1, 0.5, 0.9]).alias("_p"),
        F.avg("score_numeric").alias("mean_score"),
    )
    hospitals = distinct_count_by(rows, ["measure_id", "end_date"], "facility_id", "hospitals")
    return stats.join(hospitals, on=["measure_id", "end_date"], how="left").select(
        "measure_id",
        "end_date",
        F.coalesce(F.col("hospitals"), F.lit(0)).cast("long").alias("hospitals"),
        "values",
        F.col("_p")[0].alias("p10"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p90"),
        "mean_score",
    )


def in_latest_periods(raw: DataFrame) -> DataFrame:
    """Raw rows of each measure's latest period.

    The periods are one row per measure, so the raw rows stay where they are.
    """
    dated = raw.withColumn("_end", parse_extract_date("end_date"))
    latest = reliable_checkpoint(dated.groupBy("measure_id").agg(F.max("_end").alias("_end")))
    return join_narrow(dated, latest, ["measure_id", "_end"], "left_semi").drop("_end")


def hospital_measure_percentile(raw: DataFrame) -> DataFrame:
    """Each hospital's percentile rank on each measure in that measure's
    latest period: (rows with a strictly smaller score) / (rows - 1).

    Ranks come from a per-(measure, score) histogram with a running total,
    joined back on (measure, score), so no window ever holds a measure's
    rows.
    """
    rows = current_measurements(in_latest_periods(raw), [], versions=False).where(F.col("score_numeric").isNotNull())
    histogram = rows.groupBy("measure_id", "score_numeric").agg(F.count(F.lit(1)).alias("_count"))
    by_score = Window.partitionBy("measure_id").orderBy("score_numeric")
    ranks = histogram.select(
        "measure_id",
        "score_numeric",
        (F.sum("_count").over(by_score.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_count")).alias(
            "_below"
        ),
        F.sum("_count").over(Window.partitionBy("measure_id")).alias("_n"),
    )
    pct = F.when(F.col("_n") > 1, F.col("_below") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return rows.join(ranks, on=["measure_id", "score_numeric"], how="inner").select(
        "facility_id", "measure_id", "start_date", "score_numeric", pct.alias("pct_rank")
    )


def measure_trend_by_state(raw: DataFrame) -> DataFrame:
    """Mean current score per state, measure and period, with the previous
    period's mean for the same state and measure and the change."""
    rows = current_measurements(raw, ["state"], versions=False).where(F.col("score_numeric").isNotNull())
    cells = rows.groupBy("state", "measure_id", "end_date").agg(
        F.count_distinct("facility_id").alias("hospitals"),
        F.avg("score_numeric").alias("mean_score"),
    )
    # A period end that is not a valid date is not earlier than any other:
    # it sorts last and never serves as another period's predecessor.
    by_period = Window.partitionBy("state", "measure_id").orderBy(
        parse_extract_date("end_date").asc_nulls_last(), F.col("end_date").asc_nulls_last()
    )
    return cells.withColumn("prev_mean_score", F.lag("mean_score").over(by_period)).withColumn(
        "change", F.col("mean_score") - F.col("prev_mean_score")
    )


def late_landing_report(raw: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per measure and period: rows, rows landed more than ``days`` days
    after the period end, their share, and the first and last landing."""
    late = landed_late("end_date", "landed_at", days)
    return (
        raw.groupBy("measure_id", "end_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
        .select("measure_id", "end_date", "rows", "late_rows", "late_share", "first_landed", "last_landed")
    )


def reporting_completeness(raw: DataFrame) -> DataFrame:
    """Per hospital and measure: periods with any row, periods with a usable
    score, and periods missing out of all periods in the table.

    Rows are reduced to one per (hospital, measure, period) first; the
    number of periods in the table is a scalar subquery.
    """
    rows = raw.select(
        pad_identifier("facility_id").alias("facility_id"),
        "measure_id",
        "end_date",
        is_decimal_text("score").alias("_scored"),
    )
    periods_total = raw.agg(F.count_distinct("end_date")).scalar()
    per_period = rows.groupBy("facility_id", "measure_id", "end_date").agg(
        F.coalesce(F.bool_or("_scored"), F.lit(False)).alias("_scored")
    )
    return (
        per_period.groupBy("facility_id", "measure_id")
        .agg(
            F.count("end_date").alias("periods_reported"),
            F.count_if(F.col("_scored") & F.col("end_date").isNotNull()).alias("periods_scored"),
        )
        .select(
            "facility_id",
            "measure_id",
            periods_total.cast("int").alias("periods_total"),
            F.col("periods_reported").cast("int"),
            F.col("periods_scored").cast("int"),
            (periods_total - F.col("periods_reported")).cast("int").alias("missing_periods"),
        )
    )


def edv_mix_by_region(raw: DataFrame) -> DataFrame:
    """Emergency-department volume categories per HHS region in the latest
    period, as counts and shares of the region."""
    current = current_measurements(_in_latest_period(raw, ED_VOLUME_MEASURE), ["state"], versions=False)
    rows = current.where(F.col("score").isin(EDV_CATEGORIES))
    labelled = rows.select(hhs_region("state").alias("hhs_region"), F.col("score").alias("volume"))
    cells = share_of_group(labelled, ["hhs_region"], ["volume"], "hospitals")
    return cells.select("hhs_region", "volume", "hospitals", (F.col("hospitals") / F.col("_group_total")).alias("share"))


def key_measure_scorecard(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per listed hospital with its latest current score on each key
    measure (EDV as its category text)."""
    rows = raw.where(F.col("measure_id").isin(list(KEY_MEASURES))).withColumn(
        "facility_id", pad_identifier("facility_id")
    )
    # The latest period first, then the current version within it: one
    # aggregation per (hospital, measure).
    latest = pick_row_per_key(
        rows,
        ["facility_id", "measure_id"],
        [
            parse_extract_date("end_date"),
            parse_extract_date("start_date"),
            F.col("start_date"),
            F.col("landed_at"),
            F.col("score"),
        ],
        ["score"],
    ).withColumn("score_numeric", parse_decimal("score"))
    aggs = [
        F.max(F.when(F.col("measure_id") == m, F.col("score_numeric"))).alias(m.lower())
        for m in SCORECARD_NUMERIC
    ]
    aggs.append(F.max(F.when(F.col("measure_id") == ED_VOLUME_MEASURE, F.col("score"))).alias("edv"))
    per_facility = latest.groupBy("facility_id").agg(*aggs)
    ids = listing.select(pad_identifier("facility_id").alias("facility_id")).where(
        F.col("facility_id").isNotNull()
    ).distinct()
    return ids.join(per_facility, on="facility_id", how="left").select(
        "facility_id", *[m.lower() for m in SCORECARD_NUMERIC], "edv"
    )


def approx_facilities_per_measure(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per measure and period: exact rows and an approximate count of
    distinct hospitals (HyperLogLog++, relative standard deviation ``rsd``)."""
    return raw.groupBy("measure_id", "end_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(pad_identifier("facility_id"), rsd).alias("approx_hospitals"),
    )


def approx_score_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per measure: numeric scores counted exactly, approximate median and
    90th percentile (rank error about ``1 / accuracy`` of the count)."""
    rows = raw.where(is_decimal_text("score")).withColumn("_v", parse_decimal("score"))
    return rows.groupBy("measure_id").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("_v", [0.5, 0.9], accuracy).alias("_q"),
    ).select("measure_id", "values", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90"))


def hot_facility_detection(raw: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Facility ids holding at least ``min_share`` of all timely rows.

    Counting per id is a partial aggregation, so the shuffle carries one row
    per id and task, however hot an id is; the total is a scalar subquery.
    """
    counts = (
        raw.select(pad_identifier("facility_id").alias("facility_id"))
        .groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    total = raw.agg(F.count(F.lit(1))).scalar()
    share = F.col("approx_rows") / total
    return counts.select("facility_id", "approx_rows", share.alias("share")).where(F.col("share") >= min_share)


def sampled_score_means(raw: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Mean numeric score per measure estimated from a Bernoulli sample that
    keeps each row with probability ``fraction``."""
    sample = raw.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("measure_id").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.avg(parse_decimal("score")).alias("est_mean_score"),
    )
