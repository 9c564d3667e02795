"""Streaming merge of hospital-listing re-releases into the current listing.

The base listing is written once as batch ``-1`` of a change log; a
streaming aggregation keeps, per hospital, the winning re-release so far
(newest release, ties in text order) and every micro-batch appends the new
winners of the hospitals it touched.  Reading the log (highest batch per
hospital) gives the current listing whatever order releases arrive in, and
a replayed batch rewrites only its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse.functions.parsing import pad_identifier
from carepulse.operators.relational import nulls_last_key
from carepulse.plans.listings import LISTING_COLUMNS, TIE_ORDER, UPSERT_COLUMNS, base_listing
from carepulse.streaming import changelog
from carepulse.streaming.timely import _trigger

BASE_BATCH = -1


def write_base_snapshot(hospitals: DataFrame, table: str) -> None:
    """Write the base listing as the first batch of the change log."""
    base = base_listing(hospitals).select(
        "facility_id", *LISTING_COLUMNS, F.lit("base").alias("source"), F.lit(None).cast("timestamp").alias("release_ts")
    )
    changelog.write_batch(base, table, BASE_BATCH)


def winning_updates(arrivals: DataFrame) -> DataFrame:
    """Streaming aggregation: per padded id, the newest release, ties in
    text order (rating, ownership, name ascending, nulls last).

    Newest-first is expressed as smallest negated release time, so both
    directions fit one ``min`` over a struct.
    """
    rows = arrivals.withColumn("facility_id", pad_identifier("facility_id")).where(
        F.col("facility_id").isNotNull() & F.col("release_ts").isNotNull()
    )
    rest = [c for c in LISTING_COLUMNS if c not in TIE_ORDER]
    order = F.struct(
        (-F.unix_micros("release_ts")).alias("_newest"),
        *[nulls_last_key(c).alias(f"_t{i}") for i, c in enumerate([*TIE_ORDER, *rest])],
        *[F.col(c) for c in LISTING_COLUMNS],
        F.col("release_ts"),
    )
    best = rows.groupBy("facility_id").agg(F.min(order).alias("_best"))
    return best.select(
        "facility_id",
        *[F.col(f"_best.{c}").alias(c) for c in LISTING_COLUMNS],
        F.lit("update").alias("source"),
        F.col("_best.release_ts").alias("release_ts"),
    )


def merge_listing_updates(
    arrivals: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge arriving re-releases into the listing change log at ``table``
    (which must already hold the base snapshot)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch.select(*UPSERT_COLUMNS), table, batch_id)

    writer = (
        winning_updates(arrivals)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_current_listing(spark: SparkSession, table: str) -> DataFrame:
    """The merged current listing kept in the change log."""
    return changelog.read_current(spark, table, ["facility_id"], UPSERT_COLUMNS)
