"""Streaming jobs over arriving timely-care files.

Every job takes the streaming DataFrame of arrivals, an output location and
a checkpoint location, starts a query and returns it; callers choose the
trigger (``available_now`` processes what has arrived and stops, which is
how scheduled runs and tests drive them).  Progress and state live in the
checkpoint, so a stopped query resumes without losing or repeating rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepulse.functions.fingerprint import row_fingerprint
from carepulse.functions.parsing import landed_late, pad_identifier, parse_decimal, parse_extract_date
from carepulse.plans.timely import LATE_AFTER_DAYS, LATEST_SCORE_COLUMNS, MEASUREMENT_KEY
from carepulse.streaming import changelog
from carepulse.streaming.sources import TIMELY_SCHEMA

TIMELY_COLUMNS = [f.name for f in TIMELY_SCHEMA.fields]

#: What is kept of a version, in the order in which versions are compared.
_VERSION = ["landed_at", "score", "sample", "footnote"]


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def land_timely(
    arrivals: DataFrame,
    raw_table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every arriving row, unchanged, to the raw-zone table.

    The file sink records committed batches in its own log and readers only
    see committed files, so each input row lands exactly once.
    """
    writer = (
        arrivals.select(*TIMELY_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", raw_table)
    )
    return _trigger(writer, available_now, processing_time).start()


def dedup_timely(
    arrivals: DataFrame,
    raw_table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each distinct row once, however far apart its copies arrive.

    Deduplication state holds one key per distinct row seen (there is no
    event time after which a copy can no longer arrive).  The key is a
    64-character fingerprint of the whole row rather than the row itself,
    which keeps the state small whatever the width of the rows; on a cluster
    the state belongs in the RocksDB state store.
    """
    writer = (
        arrivals.select(*TIMELY_COLUMNS)
        .withColumn("_row_key", row_fingerprint(TIMELY_COLUMNS))
        .dropDuplicates(["_row_key"])
        .drop("_row_key")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", raw_table)
    )
    return _trigger(writer, available_now, processing_time).start()


def landing_counts(arrivals: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Streaming aggregation: rows per UTC landing day and measure, and how
    many of them landed more than ``days`` days after the period end."""
    late = F.coalesce(landed_late("end_date", "landed_at", days), F.lit(False))
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).cast("int"))
    return arrivals.groupBy(utc_day.alias("landing_date"), "measure_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))


def count_landings(
    arrivals: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain the landing-count table.

    The result has one row per day and measure, so it is small; each
    micro-batch rewrites it whole from the aggregation state (complete
    mode), which makes a replayed batch harmless.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (
        landing_counts(arrivals)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now, processing_time).start()


def route_rows(arrivals: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Add ``reason`` (``bad_date``, ``late`` or null) and ``route``
    (``quarantine`` when there is a reason, else ``main``)."""
    bad_date = parse_extract_date("end_date").isNull()
    late = F.coalesce(landed_late("end_date", "landed_at", days), F.lit(False))
    reason = F.when(bad_date, F.lit("bad_date")).when(late, F.lit("late"))
    return arrivals.select(*TIMELY_COLUMNS).withColumn("reason", reason).withColumn(
        "route", F.when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(F.lit("main"))
    )


def quarantine_late_rows(
    arrivals: DataFrame,
    main_table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Send good rows to the main table and late or malformed rows, with
    their reason, to the quarantine table.

    Each micro-batch is written once per table into its own batch folder in
    overwrite mode, so a replayed batch replaces its earlier attempt.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        # Two narrow passes over the batch's new files, submitted together
        # (caching the batch would cost more than re-reading it).
        main = batch.where(F.col("route") == "main").select(*TIMELY_COLUMNS)
        held = batch.where(F.col("route") == "quarantine").select(*TIMELY_COLUMNS, "reason")
        with ThreadPoolExecutor(max_workers=2) as pool:
            done = [
                pool.submit(changelog.write_batch, main, main_table, batch_id),
                pool.submit(changelog.write_batch, held, quarantine_table, batch_id),
            ]
            for job in done:
                job.result()

    writer = (
        route_rows(arrivals).writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
            publish
        )
    )
    return _trigger(writer, available_now, processing_time).start()


def read_routed(spark: SparkSession, main_table: str, quarantine_table: str) -> DataFrame:
    """Both routed tables as one: every row with its route and reason."""
    main = spark.read.parquet(main_table).select(*TIMELY_COLUMNS).withColumn(
        "route", F.lit("main")
    ).withColumn("reason", F.lit(None).cast("string"))
    quarantined = spark.read.parquet(quarantine_table).select(*TIMELY_COLUMNS, "reason").withColumn(
        "route", F.lit("quarantine")
    )
    return main.unionByName(quarantined).select(*TIMELY_COLUMNS, "route", "reason")


def measurement_summaries(arrivals: DataFrame) -> DataFrame:
    """What a batch of arrivals tells of each measurement: the version landed
    last (ties to the greatest score text), the number of versions and the
    distinct score texts.

    Summaries of several batches add up to that of all their rows, whatever
    the order of arrival.  Rows are shuffled once by measurement, as nearly
    every row is a measurement of its own.
    """
    rows = arrivals.select(pad_identifier("facility_id").alias("facility_id"), *MEASUREMENT_KEY[1:], *_VERSION)
    return rows.repartition(*MEASUREMENT_KEY).groupBy(*MEASUREMENT_KEY).agg(
        F.max(F.struct(*_VERSION)).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
        F.collect_set("score").alias("scores"),
    )


def upsert_latest_scores(
    arrivals: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain the current-version table of timely measurements as rows arrive.

    The state of every measurement is kept in the table, as the summaries of
    each micro-batch, so no executor holds it in memory between batches.  A
    batch replayed after a restart replaces its own summaries, and nothing is
    counted twice.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(measurement_summaries(batch), table, batch_id)

    writer = arrivals.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _trigger(writer, available_now, processing_time).start()


def read_latest_scores(spark: SparkSession, table: str) -> DataFrame:
    """The current-version table maintained by ``upsert_latest_scores``."""
    known = spark.read.parquet(table)
    if changelog.batch_count(known) > 1:  # one batch has a single row per measurement
        known = known.repartition(*MEASUREMENT_KEY).groupBy(*MEASUREMENT_KEY).agg(
            F.max("latest").alias("latest"),
            F.sum("versions").alias("versions"),
            F.array_distinct(F.flatten(F.collect_list("scores"))).alias("scores"),
        )
    return known.select(
        *MEASUREMENT_KEY,
        *[F.col("latest")[c].alias(c) for c in ("score", "sample", "footnote", "landed_at")],
        parse_decimal(F.col("latest.score")).alias("score_numeric"),
        "versions",
        F.size("scores").cast("long").alias("distinct_scores"),
    ).select(*LATEST_SCORE_COLUMNS)
