"""Streaming jobs run over a folder of extract files until caught up.

Each job treats the folder as the landing area of arriving files (the
table's own file is what has arrived so far), runs its streaming query with
an available-now trigger, waits for it to finish and returns the resulting
table.  Table and progress are kept in ``work_dir``: called again with the same
folder, a job goes on where it stopped and reads only new arrivals.  Without
one it begins anew in a fresh folder of the shared work area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.session import new_work_dir
from carepulse.sources.tables import read_table, table_path
from carepulse.streaming import listings, timely
from carepulse.streaming.sources import LISTING_UPDATE_SCHEMA, TIMELY_SCHEMA, read_arrivals

def arrival_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file glob of the arrivals of table ``name``.

    A table stored as a single ``<name>.parquet`` file arrives in the folder
    itself; a table stored as a folder of part files arrives inside that
    folder.  Only the file listing is consulted, never the rows.
    """
    path = table_path(data_dir, name)
    files = read_table(spark, data_dir, name).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return data_dir, f"{name}.parquet"
    return path, "*.parquet"


def _arrivals(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    folder, glob = arrival_location(spark, data_dir, name)
    return read_arrivals(spark, folder, schema, glob)


def _timely_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arrivals(spark, data_dir, "timely_effective_care", TIMELY_SCHEMA)


def stream_land_timely(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land arriving timely-care files into the raw zone; returns the landed table."""
    work = work_dir or new_work_dir(spark, "stream-land-timely")
    query = timely.land_timely(_timely_arrivals(spark, data_dir), f"{work}/raw", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/raw")


def stream_timely_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land each distinct arriving timely-care row once; returns the table."""
    work = work_dir or new_work_dir(spark, "stream-timely-dedup")
    query = timely.dedup_timely(_timely_arrivals(spark, data_dir), f"{work}/raw", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/raw")


def stream_landing_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows landed per UTC day and measure, maintained as files arrive."""
    work = work_dir or new_work_dir(spark, "stream-landing-counts")
    query = timely.count_landings(_timely_arrivals(spark, data_dir), f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/counts")


def stream_late_row_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Route arriving rows to the main or the quarantine table; returns
    every row with its route and reason."""
    work = work_dir or new_work_dir(spark, "stream-quarantine")
    query = timely.quarantine_late_rows(
        _timely_arrivals(spark, data_dir), f"{work}/main", f"{work}/quarantine", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return timely.read_routed(spark, f"{work}/main", f"{work}/quarantine")


def stream_latest_timely_scores(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current version of every timely measurement, upserted as rows arrive."""
    work = work_dir or new_work_dir(spark, "stream-latest-scores")
    query = timely.upsert_latest_scores(_timely_arrivals(spark, data_dir), f"{work}/current", f"{work}/checkpoint")
    query.awaitTermination()
    return timely.read_latest_scores(spark, f"{work}/current")


def stream_hospital_updates_merge(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge arriving listing re-releases into the base listing."""
    work = work_dir or new_work_dir(spark, "stream-listing-merge")
    table = f"{work}/listing"
    listings.write_base_snapshot(read_table(spark, data_dir, "hospital_general_info"), table)
    arrivals = _arrivals(spark, data_dir, "hospital_info_updates", LISTING_UPDATE_SCHEMA)
    query = listings.merge_listing_updates(arrivals, table, f"{work}/checkpoint")
    query.awaitTermination()
    return listings.read_current_listing(spark, table)
