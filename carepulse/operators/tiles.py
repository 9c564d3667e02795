"""Global ranking and equal-count tiles without a single-partition window.

``NTILE(k) OVER (ORDER BY ...)`` with no partition sends the whole table to
one task.  Here the rows are range-partitioned and sorted on the full order,
each row gets its position inside its partition, and a table with one row per
partition (its size is bounded by the partition count, so it is safe to
broadcast) turns that into a global position.  The tile follows from the
global position and the total row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.session import reliable_checkpoint


def global_position(
    df: DataFrame, order: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """Add ``_pos`` (0-based position in the total order) and ``_n`` (rows).

    ``order`` must be a total order (end it with a unique key) for positions
    to be reproducible.  The range-partitioned, sorted rows are checkpointed
    before positions are read, so a recomputation cannot reshuffle them.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(max(1, n_parts), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = reliable_checkpoint(ordered)
    per_part = ordered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_n"),
    )
    return (
        ordered.join(F.broadcast(offsets), on="_pid")
        .withColumn("_pos", F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def tile_of_position(pos: Column, n: Column, tiles: int) -> Column:
    """Equal-count tile (1-based) of a 0-based position among ``n`` rows.

    The first ``n mod tiles`` tiles hold one row more than the others, as
    SQL ``NTILE`` does.
    """
    k = F.lit(tiles).cast("long")
    q = F.floor(n / k).cast("long")
    r = (n % k).cast("long")
    big = r * (q + 1)
    return (
        F.when(pos < big, F.floor(pos / (q + 1)) + 1)
        .otherwise(r + F.floor((pos - big) / q) + 1)
        .cast("int")
    )


def global_ntile(
    df: DataFrame,
    tiles: int,
    order: Sequence[Column],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add column ``out``: the equal-count tile of each row under ``order``."""
    ranked = global_position(df, order, partitions)
    return ranked.withColumn(out, tile_of_position(F.col("_pos"), F.col("_n"), tiles)).drop(
        "_pos", "_n"
    )
