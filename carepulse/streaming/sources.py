"""Streaming sources: arriving extract files read with a declared schema.

Files arrive in a landing folder; the stream picks up every new file that
matches a glob, never infers a schema and records its progress in the
query's checkpoint, so a restarted query neither skips nor re-reads files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TEXT = T.StringType()

# Declared schema of arriving timely-and-effective-care files.
TIMELY_SCHEMA = T.StructType(
    [
        T.StructField("facility_id", _TEXT),
        T.StructField("facility_name", _TEXT),
        T.StructField("state", _TEXT),
        T.StructField("condition", _TEXT),
        T.StructField("measure_id", _TEXT),
        T.StructField("measure_name", _TEXT),
        T.StructField("score", _TEXT),
        T.StructField("sample", _TEXT),
        T.StructField("footnote", _TEXT),
        T.StructField("start_date", _TEXT),
        T.StructField("end_date", _TEXT),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Declared schema of arriving hospital-listing re-releases.
LISTING_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("release_ts", T.TimestampType()),
        T.StructField("facility_id", _TEXT),
        T.StructField("hospital_name", _TEXT),
        T.StructField("state", _TEXT),
        T.StructField("hospital_type", _TEXT),
        T.StructField("hospital_ownership", _TEXT),
        T.StructField("hospital_overall_rating", _TEXT),
        T.StructField("emergency_services", _TEXT),
    ]
)


def read_arrivals(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over files of ``folder`` matching ``glob``."""
    reader = spark.readStream.schema(schema).format(fmt).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
