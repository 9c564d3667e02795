"""The JSON quality report sink.

The report is one JSON document::

    {"run_timestamp": ..., "datasets": {name: {"checks": [{check, status,
     detail}, ...], "status": ...}, ...}, "overall_status": ...}

It is assembled with Spark from the check-results table (one row per check,
so its size is bounded by the number of rules, not by the data) and written
as a single text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_document(results: DataFrame) -> DataFrame:
    """One-row DataFrame with column ``value``: the report as JSON text.

    ``results`` has columns seq, dataset, check, status, detail.
    """
    severity = (
        F.when(F.col("status") == "FAIL", F.lit(2)).when(F.col("status") == "WARN", F.lit(1)).otherwise(F.lit(0))
    )
    per_dataset = results.groupBy("dataset").agg(
        F.min("seq").alias("first_seq"),
        F.sort_array(F.collect_list(F.struct("seq", "check", "status", "detail"))).alias("entries"),
        F.max(severity).alias("worst"),
    )
    per_dataset = per_dataset.select(
        "dataset",
        "first_seq",
        F.struct(
            F.transform("entries", lambda e: F.struct(e["check"].alias("check"), e["status"].alias("status"),
                                                      e["detail"].alias("detail"))).alias("checks"),
            F.when(F.col("worst") == 2, "FAIL").when(F.col("worst") == 1, "WARN").otherwise("PASS").alias("status"),
        ).alias("body"),
        "worst",
    )
    doc = per_dataset.agg(
        F.sort_array(F.collect_list(F.struct("first_seq", "dataset", "body"))).alias("ds"),
        F.max("worst").alias("worst"),
    )
    return doc.select(
        F.to_json(
            F.struct(
                F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("run_timestamp"),
                F.map_from_entries(
                    F.transform("ds", lambda d: F.struct(d["dataset"], d["body"]))
                ).alias("datasets"),
                F.when(F.col("worst") == 2, "FAIL").otherwise("PASS").alias("overall_status"),
            )
        ).alias("value")
    )


def write_report(results: DataFrame, path: str) -> None:
    """Write the report document as one text file under folder ``path``,
    replacing an earlier report there."""
    report_document(results).coalesce(1).write.mode("overwrite").text(path)
