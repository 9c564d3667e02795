"""An upsert table kept as a log of idempotent micro-batch writes.

Each micro-batch is written to its own ``batch_id=<n>`` folder in overwrite
mode, so a batch replayed after a restart replaces its own earlier attempt and
nothing is counted twice.  Where a batch holds complete new rows, as a stateful
aggregation emits them in update mode, the current table is the row of the
highest batch per key, selected with one aggregation (no window over a key's
history).

With a table format that supports ``MERGE`` the same micro-batch would be
merged in place; plain Parquet needs the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.relational import pick_row_per_key

BATCH_COLUMN = "batch_id"


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of it."""
    rows.write.mode("overwrite").parquet(batch_path(table, batch_id))


def batch_count(log: DataFrame) -> int:
    """How many micro-batches the files of a log come from."""
    return len({file.rsplit("/", 2)[-2] for file in log.inputFiles()})


def read_current(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current row per key: the one written by the highest batch."""
    log = spark.read.parquet(table)
    latest = pick_row_per_key(log, keys, [F.col(BATCH_COLUMN)], [c for c in columns if c not in keys])
    return latest.select(*columns)
