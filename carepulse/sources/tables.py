"""Reading the raw hospital extracts from a folder of tables.

A folder holds one Parquet table per dataset, named ``<dataset>.parquet``.
Reads are lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Raw datasets the hospital pipeline knows about.
RAW_TABLES = [
    "hospital_general_info",
    "readmissions",
    "readmissions_history",
    "timely_effective_care",
    "medicare_spending",
    "complications_deaths",
    "hospital_info_updates",
    "api_pages",
]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a table of format ``fmt`` can be resolved at ``path``.

    Resolving reads only metadata (file listing and schema), never the rows.
    """
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
    return True
