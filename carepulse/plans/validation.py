"""Quality suites of the processed hospital tables and the jobs that run them.

The three suites restate what the processed tables must look like: enough
rows, few nulls, unique keys, values in plausible ranges and readmission
rows that belong to listed hospitals.  Row minimums are parameters: small
extracts legitimately fail them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.quality import (
    CheckResult,
    DuplicateRule,
    NullRateRule,
    RangeRule,
    ReferentialRule,
    RowCountRule,
    Suite,
    overall_status,
    range_checks,
    referential_check,
    null_rates,
    results_frame,
    run_suite,
)
from carepulse.sources.report import write_report
from carepulse.sources.tables import table_exists

# Processed tables the suites check, in reporting order.
VALIDATED_TABLES = ("hospital_master", "readmissions_detail", "state_summary")

# Minimum row counts of the processed tables.
MIN_MASTER_ROWS = 4_000
MIN_DETAIL_ROWS = 10_000
MIN_STATE_ROWS = 50

MASTER_RANGES = [
    RangeRule("star_rating", 1, 5),
    RangeRule("avg_excess_readmission_ratio", 0.5, 2.0),
    RangeRule("mspb_score", 0.5, 2.0),
    RangeRule("readmission_rate", 0, 1),
]
DETAIL_RANGES = [
    RangeRule("excess_readmission_ratio", 0.3, 3.0),
    RangeRule("predicted_readmission_rate", 0, 50),
    RangeRule("expected_readmission_rate", 0, 50),
]
STATE_RANGES = [
    RangeRule("avg_star_rating", 1, 5),
    RangeRule("pct_penalized", 0, 1),
    RangeRule("avg_mspb_score", 0.5, 2.0),
]


def master_suite(min_rows: int = MIN_MASTER_ROWS) -> Suite:
    return Suite(
        "hospital_master",
        [RowCountRule(min_rows), NullRateRule(), DuplicateRule(("facility_id",)), *MASTER_RANGES],
    )


def detail_suite(min_rows: int = MIN_DETAIL_ROWS) -> Suite:
    return Suite(
        "readmissions_detail",
        [
            RowCountRule(min_rows),
            NullRateRule(),
            *DETAIL_RANGES,
            ReferentialRule("facility_id", "hospital_master", "facility_id"),
        ],
    )


def state_suite(min_rows: int = MIN_STATE_ROWS) -> Suite:
    return Suite(
        "state_summary",
        [RowCountRule(min_rows), NullRateRule(), DuplicateRule(("state",)), *STATE_RANGES],
    )


def validate_tables(
    master: DataFrame,
    detail: DataFrame,
    states: DataFrame,
    min_rows: dict[str, int] | None = None,
) -> list[CheckResult]:
    """Run the three suites; returns every check result in reporting order."""
    mins = min_rows or {}
    # The suites are independent Spark jobs; they run side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        runs = [
            pool.submit(run_suite, master, master_suite(mins.get("hospital_master", MIN_MASTER_ROWS))),
            pool.submit(
                run_suite,
                detail,
                detail_suite(mins.get("readmissions_detail", MIN_DETAIL_ROWS)),
                {"hospital_master": master},
            ),
            pool.submit(run_suite, states, state_suite(mins.get("state_summary", MIN_STATE_ROWS))),
        ]
        return [result for run in runs for result in run.result()]


def validate_and_report(
    spark: SparkSession,
    master: DataFrame,
    detail: DataFrame,
    states: DataFrame,
    report_dir: str,
    min_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Validate the processed tables, write the JSON report under
    ``report_dir`` and return the results with the overall status."""
    return report_results(spark, validate_tables(master, detail, states, min_rows), report_dir)


def null_rates_of_tables(master: DataFrame, detail: DataFrame, states: DataFrame) -> DataFrame:
    """Null rate of every column of the three processed tables."""
    return (
        null_rates(master, "hospital_master")
        .unionByName(null_rates(detail, "readmissions_detail"))
        .unionByName(null_rates(states, "state_summary"))
    )


def range_checks_of_tables(master: DataFrame, detail: DataFrame, states: DataFrame) -> DataFrame:
    """Range checks of the three processed tables with their bounds."""
    return (
        range_checks(master, "hospital_master", MASTER_RANGES)
        .unionByName(range_checks(detail, "readmissions_detail", DETAIL_RANGES))
        .unionByName(range_checks(states, "state_summary", STATE_RANGES))
    )


def detail_referential_check(detail: DataFrame, master: DataFrame) -> DataFrame:
    """Orphan readmission facility ids against the master, 5% rule."""
    return referential_check(detail, "facility_id", master, "facility_id", "hospital_master").select(
        "check", "child_keys", "orphan_keys", "orphan_pct", "status"
    )


def existence_checks(spark: SparkSession, folder: str, fmt: str = "parquet") -> list[CheckResult]:
    """``file_exists`` per processed table: FAIL when it cannot be resolved."""
    results = []
    for name in VALIDATED_TABLES:
        path = f"{folder.rstrip('/')}/{name}"
        found = table_exists(spark, path, fmt)
        detail = f"File found: {name}" if found else f"File not found: {path}"
        results.append(CheckResult(name, "file_exists", "PASS" if found else "FAIL", detail, 1.0 if found else 0.0))
    return results


class ValidationFailedError(RuntimeError):
    """A processed table failed a check; the report has been written.

    ``results`` holds every check result, ``failed`` the failed ones.
    """

    def __init__(self, results: list[CheckResult]) -> None:
        self.results = results
        self.failed = [r for r in results if r.status == "FAIL"]
        super().__init__("; ".join(f"{r.dataset}.{r.check}: {r.detail}" for r in self.failed))


def check_written_tables(
    spark: SparkSession,
    folder: str,
    read: Callable[[str], DataFrame],
    fmt: str = "parquet",
    min_rows: dict[str, int] | None = None,
) -> list[CheckResult]:
    """Every check of the processed tables written under ``folder``, table by table.

    ``read`` gives a table by its name.  When any table is missing, only the existence
    checks are made.
    """
    found = existence_checks(spark, folder, fmt)
    if any(r.status == "FAIL" for r in found):
        return found
    checked = validate_tables(*(read(name) for name in VALIDATED_TABLES), min_rows)
    return [r for name in VALIDATED_TABLES for r in (*found, *checked) if r.dataset == name]


def report_results(spark: SparkSession, results: list[CheckResult], report_dir: str) -> DataFrame:
    """Writes the JSON quality report; returns the results with the overall status."""
    frame = results_frame(spark, results)
    write_report(frame, report_dir)
    return frame.withColumn("overall_status", F.lit(overall_status(results)))


def validate_folder(
    spark: SparkSession,
    folder: str,
    report_dir: str,
    fmt: str = "parquet",
    min_rows: dict[str, int] | None = None,
) -> DataFrame:
    """Validate the processed tables written under ``folder``.

    Existence is checked first; when any table is missing the run stops
    there and the report holds only the existence checks.  Otherwise the
    three suites run on the written tables.  The JSON report is written under
    ``report_dir``; then a failed check raises ``ValidationFailedError``, so that
    a scheduler publishes nothing.  Otherwise, warnings included, returns the
    results with the overall status.
    """

    def read(name: str) -> DataFrame:
        return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}")

    results = check_written_tables(spark, folder, read, fmt, min_rows)
    reported = report_results(spark, results, report_dir)
    if overall_status(results) == "FAIL":
        raise ValidationFailedError(results)
    return reported
