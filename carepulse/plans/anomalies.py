"""Anomalous timely-care scores.

A current score is compared with two baselines, each summarised by its median and the
deviations from it:

* the hospital's own history: the same hospital and measure over all periods;
* its peers: all hospitals reporting the measure for the same period.

The modified z-score ``0.6745 * (x - median) / MAD`` is flagged from ``threshold`` (3.5 is
the customary cut-off).  Where most scores are equal the median absolute deviation (MAD)
is zero; the mean absolute deviation then takes its place, so the one score that
differs is still found.  A baseline without any deviation flags nothing.  Histories of
any length are judged; ``own_periods`` lets a reader filter short ones.

A hospital's history of a measure has a row per period, so it is summarised as an array.
The peers are summarised from counts of equal scores, which are joined back as a table of
a row per measure and period.  Scores are never shuffled by measure and period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.operators.sized_join import join_narrow
from carepulse.plans.timely import current_measurements
from carepulse.session import reliable_checkpoint

# Scales that make the deviations comparable to a standard deviation.
MAD_SCALE = 0.6745
MEAN_SCALE = 0.7979

DEFAULT_THRESHOLD = 3.5


def _z(prefix: str) -> Column:
    distance = F.col("score_numeric") - F.col(f"{prefix}_median")
    mad, mean = F.col(f"{prefix}_mad"), F.col(f"{prefix}_mean_deviation")
    return F.when(mad > 0, MAD_SCALE * distance / mad).when(mean > 0, MEAN_SCALE * distance / mean)


def _middle(values: Column) -> Column:
    """Median of a sorted array."""
    low, high = F.floor((F.size(values) + 1) / 2), F.floor(F.size(values) / 2) + 1
    return (F.element_at(values, low.cast("int")) + F.element_at(values, high.cast("int"))) / 2.0


def _with_own_baseline(rows: DataFrame) -> DataFrame:
    history = F.collect_list(F.struct("start_date", "end_date", "score_numeric"))
    own = rows.groupBy("facility_id", "measure_id").agg(history.alias("_rows"))
    own = own.withColumn("own_n", F.size("_rows"))
    own = own.withColumn("own_median", _middle(F.array_sort(F.col("_rows.score_numeric"))))
    own = own.withColumn("_off", F.array_sort(F.transform("_rows.score_numeric", lambda x: F.abs(x - F.col("own_median")))))
    own = own.withColumn("own_mad", _middle(F.col("_off")))
    own = own.withColumn("own_mean_deviation", F.aggregate("_off", F.lit(0.0), lambda a, x: a + x) / F.col("own_n"))
    return own.withColumn("_row", F.explode("_rows")).select("*", "_row.*").drop("_rows", "_row", "_off")


def _peer_baseline(rows: DataFrame) -> DataFrame:
    keys = ["measure_id", "end_date"]
    counts = rows.groupBy(*keys, "score_numeric").agg(F.count(F.lit(1)).alias("n"))
    medians = counts.groupBy(*keys).agg(
        F.sum("n").alias("peer_n"), F.percentile("score_numeric", F.lit(0.5), F.col("n")).alias("peer_median")
    )
    off = F.abs(F.col("score_numeric") - F.col("peer_median"))
    deviations = counts.join(medians, keys).withColumn("_off", off).groupBy(*keys, "peer_n", "peer_median")
    return deviations.agg(
        F.percentile("_off", F.lit(0.5), F.col("n")).alias("peer_mad"),
        (F.sum(F.col("_off") * F.col("n")) / F.sum("n")).alias("peer_mean_deviation"),
    )


def score_anomalies(raw: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Current numeric timely scores that are anomalous against the hospital's own
    history, its peers, or both.

    Columns: facility_id, measure_id, start_date, end_date, score_numeric,
    own_periods, own_median, own_mad, z_own, peer_count, peer_median,
    peer_mad, z_peer, anomaly (``own_history``, ``peers`` or ``both``).
    """
    rows = current_measurements(raw, [], versions=False).where(F.col("score_numeric").isNotNull())
    rows = rows.select("facility_id", "measure_id", "start_date", "end_date", F.col("score_numeric").cast("double").alias("score_numeric"))
    # Both baselines read these rows: they are worked out once.
    rows = reliable_checkpoint(rows)
    scored = join_narrow(_with_own_baseline(rows), reliable_checkpoint(_peer_baseline(rows)), ["measure_id", "end_date"], "inner")
    scored = scored.withColumns({"z_own": _z("own"), "z_peer": _z("peer")})
    own, peers = (F.coalesce(F.abs(F.col(z)) >= threshold, F.lit(False)) for z in ("z_own", "z_peer"))
    label = F.when(own & peers, F.lit("both")).when(own, F.lit("own_history")).when(peers, F.lit("peers"))
    return scored.withColumn("anomaly", label).where(F.col("anomaly").isNotNull()).select(
        "facility_id",
        "measure_id",
        "start_date",
        "end_date",
        "score_numeric",
        F.col("own_n").cast("long").alias("own_periods"),
        "own_median",
        "own_mad",
        "z_own",
        F.col("peer_n").cast("long").alias("peer_count"),
        "peer_median",
        "peer_mad",
        "z_peer",
        "anomaly",
    )
