"""Landing registered datasets in the raw zone, with an audit trail.

Each dataset is read from its source and written whole to
``<raw_zone>/<landed name>``, replacing an earlier copy (an interrupted run
is repaired by running again).  The row count is observed on the write job
itself, so landing reads the source once.  Every attempt yields an audit
record; landing one dataset raises on failure, landing all records the
failure and goes on with the rest.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.registry import DATASETS, Dataset

SourceReader = Callable[[], DataFrame]

AUDIT_SCHEMA = (
    "dataset string, dataset_id string, status string, rows bigint, columns int, "
    "output_path string, error string, elapsed_seconds double, landed_at timestamp"
)


@dataclass(frozen=True)
class LandingRecord:
    dataset: str
    dataset_id: str
    status: str
    rows: int | None
    columns: int | None
    output_path: str | None
    error: str | None
    elapsed_seconds: float
    landed_at: datetime


class LandingError(RuntimeError):
    """Raised when a single requested dataset cannot be landed."""

    def __init__(self, record: LandingRecord):
        super().__init__(f"landing {record.dataset} failed: {record.error}")
        self.record = record


def _land(dataset: Dataset, read: SourceReader, raw_zone: str, fmt: str) -> LandingRecord:
    start = time.monotonic()
    output = f"{raw_zone.rstrip('/')}/{dataset.landed_name}"
    try:
        df = read()
        observed = Observation(f"landed_{dataset.name}")
        counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").format(fmt).save(output)
        rows = int(observed.get["rows"])
        return LandingRecord(
            dataset.name, dataset.dataset_id, "success", rows, len(df.columns), output, None,
            round(time.monotonic() - start, 3), datetime.now(timezone.utc),
        )
    except Exception as err:  # every failure becomes an audit record
        return LandingRecord(
            dataset.name, dataset.dataset_id, "failed", None, None, None, f"{type(err).__name__}: {err}",
            round(time.monotonic() - start, 3), datetime.now(timezone.utc),
        )


def land_dataset(
    dataset: Dataset, read: SourceReader, raw_zone: str, fmt: str = "parquet"
) -> LandingRecord:
    """Land one dataset; raises ``LandingError`` (carrying the audit record)
    when it cannot be read or written."""
    record = _land(dataset, read, raw_zone, fmt)
    if record.status != "success":
        raise LandingError(record)
    return record


def _missing_source(name: str) -> SourceReader:
    def reader() -> DataFrame:
        raise FileNotFoundError(f"no source registered for {name}")

    return reader


def land_all(
    spark: SparkSession,
    sources: Mapping[str, SourceReader],
    raw_zone: str,
    fmt: str = "parquet",
    datasets: tuple[Dataset, ...] = DATASETS,
    parallel: int = 4,
) -> DataFrame:
    """Land every registered dataset and return the audit table, one row per
    attempt, in registry order.  A dataset without a source, or whose read or
    write fails, is recorded as failed and the others still land.

    Up to ``parallel`` datasets are landed at once: each is an independent
    Spark job, so small datasets do not wait behind large ones and the
    cluster's slots stay busy.
    """
    readers = [(ds, sources.get(ds.name) or _missing_source(ds.name)) for ds in datasets]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        records = list(pool.map(lambda pair: _land(pair[0], pair[1], raw_zone, fmt), readers))
    rows = [
        (r.dataset, r.dataset_id, r.status, r.rows, r.columns, r.output_path, r.error, r.elapsed_seconds, r.landed_at)
        for r in records
    ]
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
