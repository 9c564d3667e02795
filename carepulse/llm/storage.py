"""Intermediate tables in the folder that the session shares with its executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from carepulse.session import new_work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folders written here, by the tables that read them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str, *instead_of: DataFrame | None) -> DataFrame:
    """Writes ``df`` as a table in the shared work folder and reads it again.

    What follows reads the written files, so a lost executor costs no work
    upstream and expensive columns are computed once.  ``instead_of`` are
    tables that nothing will read any more, such as the one of the round before; their
    files are deleted if this function wrote them.
    """
    path = new_work_dir(df.sparkSession, purpose)
    # shuffle files go as soon as the query has ended
    with setting(df.sparkSession, _CLEANUP, "true"):
        df.write.parquet(path)
    for old in instead_of:
        if old is not None and (folder := _FOLDERS.pop(old, None)):
            _delete(df.sparkSession, folder)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Gives a session setting another value for the queries that run meanwhile."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
