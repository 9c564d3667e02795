"""The three stages in order: land, transform, validate.

``run_etl`` is what a scheduler calls: it lands the registered datasets from
a source folder into ``<out>/raw``, builds the processed tables from the
landed copies into ``<out>/processed`` and validates the written tables,
publishing the quality report under ``<out>/report``.  A dataset that fails
to land is recorded in the audit; if it is one of the transform stage's
inputs, the run stops there (an older landed copy is never used in its
place) and nothing downstream is written.  Processed tables that fail a check
raise ``ValidationFailedError`` once the report is written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.plans.transform_stage import REQUIRED_INPUTS, MissingInputError, build_processed_tables
from carepulse.plans.validation import validate_folder
from carepulse.sources.landing import SourceReader, land_all

SUMMARY_SCHEMA = "stage string, item string, status string, rows bigint, detail string"


def run_etl(
    spark: SparkSession,
    sources: Mapping[str, SourceReader],
    out_dir: str,
    fmt: str = "parquet",
    min_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Run landing, the transform stage and validation; returns one summary
    row per landed dataset, written table and validated table."""
    out = out_dir.rstrip("/")
    audit = land_all(spark, sources, f"{out}/raw", fmt).collect()
    summary = [("land", r["dataset"], r["status"], r["rows"], r["error"]) for r in audit]
    landed = {r["dataset"]: r["output_path"] for r in audit if r["status"] == "success"}
    not_landed = [name for name in REQUIRED_INPUTS if name not in landed]
    if not_landed:
        # An older copy in the raw zone must not stand in for a failed landing.
        summary.append(("transform", "inputs", "failed", None, f"not landed: {', '.join(not_landed)}"))
        return spark.createDataFrame(summary, SUMMARY_SCHEMA)
    inputs = {name: landed[name] for name in REQUIRED_INPUTS}
    try:
        written = build_processed_tables(spark, inputs, f"{out}/processed", fmt, fmt).collect()
    except MissingInputError as err:
        summary.append(("transform", "inputs", "failed", None, str(err)))
        return spark.createDataFrame(summary, SUMMARY_SCHEMA)
    summary += [("transform", r["table_name"], "success", r["rows"], None) for r in written]
    results = validate_folder(spark, f"{out}/processed", f"{out}/report", fmt, min_rows)
    per_table = results.groupBy("dataset").agg(
        F.max(F.when(F.col("status") == "FAIL", 2).when(F.col("status") == "WARN", 1).otherwise(0)).alias("_worst"),
        F.count(F.lit(1)).alias("_checks"),
    ).collect()
    names = {0: "PASS", 1: "WARN", 2: "FAIL"}
    summary += [
        ("validate", r["dataset"], names[r["_worst"]], None, f"{r['_checks']} checks") for r in sorted(
            per_table, key=lambda r: r["dataset"]
        )
    ]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
