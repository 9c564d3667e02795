"""Publishing the hospital tables for dashboards, only when they pass their checks.

A run writes the three tables as CSV into a version folder that no reader knows yet,
validates the written copies, writes the JSON quality report, and then publishes all three
tables or none (see ``carepulse.sources.versions``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators.quality import FAIL, WARN, CheckResult, dataset_status
from carepulse.plans.transform_stage import MissingInputError, write_hospital_tables
from carepulse.plans.validation import VALIDATED_TABLES, ValidationFailedError, check_written_tables, report_results
from carepulse.sources.csv import read_csv_table
from carepulse.sources.tables import table_exists
from carepulse.sources.versions import current_version, new_version, publish, version_folder

PUBLISHED_INPUTS = ("hospital_general_info", "readmissions", "medicare_spending")
SUMMARY_SCHEMA = "table_name string, rows bigint, failed_checks int, warned_checks int, status string, published boolean"


def _summary(spark: SparkSession, rows: Mapping[str, int], results: list[CheckResult]) -> DataFrame:
    published = all(r.status != FAIL for r in results)
    lines = []
    for name in VALIDATED_TABLES:
        own = [r for r in results if r.dataset == name]
        failed, warned = (sum(r.status == status for r in own) for status in (FAIL, WARN))
        lines.append((name, rows[name], failed, warned, dataset_status(own), published))
    return spark.createDataFrame(lines, SUMMARY_SCHEMA)


def try_to_publish(
    spark: SparkSession,
    inputs: Mapping[str, str],
    root: str,
    min_rows: dict[str, int] | None = None,
) -> tuple[DataFrame, list[CheckResult]]:
    """Builds, validates and, if no check fails, publishes the hospital tables under ``root``.

    ``inputs`` maps the three raw extracts to their Parquet tables; a missing one raises
    ``MissingInputError`` before anything is written.  Returns one row per table (rows
    written, failed and warned checks, status, and whether the tables were published) and
    all check results.  The JSON report is written either way, under
    ``<root>/reports/<version>``.
    """
    missing = [name for name in PUBLISHED_INPUTS if name not in inputs or not table_exists(spark, inputs[name])]
    if missing:
        raise MissingInputError(missing)
    version = new_version()
    folder = version_folder(root, version)
    raw = [spark.read.parquet(inputs[name]) for name in PUBLISHED_INPUTS]
    written = write_hospital_tables(*raw, folder, "csv")

    def read(name: str) -> DataFrame:
        return read_csv_table(spark, f"{folder}/{name}", written[name].schema)

    results = check_written_tables(spark, folder, read, "csv", min_rows)
    report_results(spark, results, f"{root.rstrip('/')}/reports/{version}")
    if all(r.status != FAIL for r in results):
        publish(spark, root, version, VALIDATED_TABLES)
    return _summary(spark, {name: table.rows for name, table in written.items()}, results), results


def publish_or_fail(spark: SparkSession, inputs: Mapping[str, str], root: str, min_rows: dict[str, int] | None = None) -> DataFrame:
    """What a scheduler calls: like ``try_to_publish``, but a refused run raises
    ``ValidationFailedError``, which names the failed checks."""
    summary, results = try_to_publish(spark, inputs, root, min_rows)
    if any(r.status == FAIL for r in results):
        raise ValidationFailedError(results)
    return summary


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published copy of a table, every column as text as a CSV reader gets it."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return read_csv_table(spark, f"{version_folder(root, version)}/{name}")
