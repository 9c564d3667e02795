"""Tables that are published together: all of them change at once, or none does.

Each publication writes its tables into a new folder under ``<root>/versions``.  Nobody
reads that folder until a row in ``<root>/publications`` names it, and that row is a single
file put in place when its write commits.  So a run that is refused, fails or is stopped
halfway leaves the tables published before as they were, and readers that have begun with
one version finish with it.

Earlier versions stay until a retention job of the storage removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.tables import table_exists

PUBLICATION_SCHEMA = "number long, version string, tables array<string>, published_at timestamp"


def _record(root: str) -> str:
    return f"{root.rstrip('/')}/publications"


def version_folder(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}"


def new_version() -> str:
    """A name that no earlier version has."""
    return uuid.uuid4().hex


def publications(spark: SparkSession, root: str) -> DataFrame:
    """One row per publication of ``root``; the current one has the greatest ``number``."""
    path = _record(root)
    if not table_exists(spark, path):
        return spark.createDataFrame([], PUBLICATION_SCHEMA)
    return spark.read.schema(PUBLICATION_SCHEMA).parquet(path)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The name of the published version, or None before the first publication.

    Of two publications that ran side by side and took the same number, the one
    recorded later counts.
    """
    latest = publications(spark, root).agg(F.max_by("version", F.struct("number", "published_at", "version")))
    return latest.first()[0]


def publish(spark: SparkSession, root: str, version: str, tables: Sequence[str]) -> None:
    """Makes a completely written version the one that readers get."""
    last = publications(spark, root).agg(F.max("number")).first()[0] or 0
    row = spark.createDataFrame([(last + 1, version, list(tables))], "number long, version string, tables array<string>")
    row.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_record(root))
