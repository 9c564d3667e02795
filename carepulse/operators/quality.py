"""Declarative data-quality checks.

Rules are small frozen dataclasses; a suite is a list of rules for one table.
Row count, null rates, range checks and the key-duplicate check are fused
into **one pass** over the table (grouped by the duplicate key when there is
one, then combined), so a suite reads its table once; a referential check
adds one join of distinct keys.

Statuses are ``PASS``, ``WARN`` and ``FAIL``.  A table's status is the worst
of its checks; the overall status is ``FAIL`` when any check failed and
``PASS`` otherwise (warnings never fail a run).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
SEVERITY = {PASS: 0, WARN: 1, FAIL: 2}

# Share of nulls above which a column is reported.
DEFAULT_NULL_THRESHOLD = 0.30

# Share of orphan keys (in percent) from which referential integrity warns.
DEFAULT_ORPHAN_PCT = 5.0


@dataclass(frozen=True)
class RowCountRule:
    """FAIL when the table has fewer than ``min_rows`` rows."""

    min_rows: int


@dataclass(frozen=True)
class NullRateRule:
    """WARN for each column whose null share is strictly above ``threshold``."""

    threshold: float = DEFAULT_NULL_THRESHOLD


@dataclass(frozen=True)
class DuplicateRule:
    """WARN when rows repeat a key (every row of a repeated key counts)."""

    keys: tuple[str, ...]


@dataclass(frozen=True)
class RangeRule:
    """WARN when non-null values fall outside ``[lower, upper]``."""

    column: str
    lower: float
    upper: float


@dataclass(frozen=True)
class ReferentialRule:
    """WARN when ``pct`` percent or more of the distinct child keys have no
    parent row."""

    column: str
    parent_name: str
    parent_column: str
    pct: float = DEFAULT_ORPHAN_PCT


@dataclass(frozen=True)
class CheckResult:
    dataset: str
    check: str
    status: str
    detail: str
    value: float | None = None


@dataclass
class Suite:
    """Rules for one table, in reporting order."""

    dataset: str
    rules: list = field(default_factory=list)


# --- single-pass profile ------------------------------------------------------


def _is_null(c: str) -> Column:
    col = F.col(c)
    return col.isNull()


def profile_aggregates(df: DataFrame, ranges: Sequence[RangeRule]) -> list[Column]:
    """Aggregate expressions of the one-pass profile of a table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(_is_null(c)).alias(f"_null_{i}"))
    for j, rule in enumerate(ranges):
        if rule.column not in df.columns:
            continue
        v = F.col(rule.column)
        outside = v.isNotNull() & ~v.between(F.lit(rule.lower), F.lit(rule.upper))
        aggs += [
            F.count_if(outside).alias(f"_out_{j}"),
            F.min(v).cast("double").alias(f"_min_{j}"),
            F.max(v).cast("double").alias(f"_max_{j}"),
        ]
    return aggs


def null_rates(df: DataFrame, dataset: str, threshold: float = DEFAULT_NULL_THRESHOLD) -> DataFrame:
    """Null share of every column, one aggregation over the table.

    Columns: dataset, column_name, column_position (1-based), null_rate
    (0.0 for an empty table), status (WARN when strictly above ``threshold``).
    """
    profile = df.agg(*profile_aggregates(df, []))
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("column_position"),
            F.col(f"_null_{i}").alias("nulls"),
        )
        for i, c in enumerate(df.columns)
    ]
    exploded = profile.select("_rows", F.explode(F.array(*entries)).alias("e"))
    rate = F.when(F.col("_rows") > 0, F.col("e.nulls") / F.col("_rows")).otherwise(F.lit(0.0))
    return exploded.select(
        F.lit(dataset).alias("dataset"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.column_position").cast("int").alias("column_position"),
        rate.alias("null_rate"),
    ).withColumn("status", F.when(F.col("null_rate") > F.lit(threshold), F.lit(WARN)).otherwise(F.lit(PASS)))


def range_checks(df: DataFrame, dataset: str, rules: Sequence[RangeRule]) -> DataFrame:
    """Range rules of one table in one aggregation.

    Columns: dataset, column_name, lower_bound, upper_bound, out_of_range,
    min_value, max_value, status.  A missing column gives null counts and
    WARN; an all-null column passes.
    """
    profile = df.agg(*profile_aggregates(df, rules))
    entries = []
    for j, rule in enumerate(rules):
        present = rule.column in df.columns
        entries.append(
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(float(rule.lower)).alias("lower_bound"),
                F.lit(float(rule.upper)).alias("upper_bound"),
                (F.col(f"_out_{j}") if present else F.lit(None).cast("long")).alias("out_of_range"),
                (F.col(f"_min_{j}") if present else F.lit(None).cast("double")).alias("min_value"),
                (F.col(f"_max_{j}") if present else F.lit(None).cast("double")).alias("max_value"),
                F.lit(present).alias("present"),
            )
        )
    exploded = profile.select(F.explode(F.array(*entries)).alias("e"))
    status = F.when(~F.col("e.present") | (F.col("e.out_of_range") > 0), F.lit(WARN)).otherwise(F.lit(PASS))
    return exploded.select(
        F.lit(dataset).alias("dataset"),
        "e.column_name",
        "e.lower_bound",
        "e.upper_bound",
        F.col("e.out_of_range").cast("long").alias("out_of_range"),
        "e.min_value",
        "e.max_value",
        status.alias("status"),
    )


def referential_check(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    parent_name: str,
    pct: float = DEFAULT_ORPHAN_PCT,
) -> DataFrame:
    """One row: distinct non-null child keys, how many have no parent, their
    percentage (0.0 with no child keys) and PASS/WARN.

    Child keys are made distinct (partial aggregation) before the anti-join.
    """
    keys = child.select(F.col(child_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    marked = keys.join(parents.withColumn("_found", F.lit(True)), on="_key", how="left")
    counts = marked.agg(
        F.count(F.lit(1)).alias("child_keys"),
        F.count_if(F.col("_found").isNull()).alias("orphan_keys"),
    )
    orphan_pct = F.when(F.col("child_keys") > 0, F.col("orphan_keys") * 100.0 / F.col("child_keys")).otherwise(
        F.lit(0.0)
    )
    return counts.select(
        F.lit(f"ref_integrity_{parent_name}").alias("check"),
        F.col("child_keys").cast("long"),
        F.col("orphan_keys").cast("long"),
        orphan_pct.alias("orphan_pct"),
    ).withColumn("status", F.when(F.col("orphan_pct") < F.lit(pct), F.lit(PASS)).otherwise(F.lit(WARN)))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row, ``duplicates``: rows whose key occurs more than once (nulls
    equal each other)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("duplicates")
    )


# --- running a suite ------------------------------------------------------------


def _fmt_bound(x: float) -> str:
    return str(int(x)) if isinstance(x, int) else str(x)


def _fmt_2f(x: float | None) -> str:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return "nan"
    return f"{x:.2f}"


def table_profile(df: DataFrame, ranges: Sequence[RangeRule], keys: Sequence[str] = ()):
    """The one-pass profile row of a table: row count, null counts, range
    statistics and, when ``keys`` are given, ``_dups`` (rows of repeated
    keys).

    With keys the table is grouped by them once (partial aggregation before
    the shuffle) and the per-key partial counts are combined in a second,
    tiny aggregation, so the duplicate check shares the scan.
    """
    aggs = profile_aggregates(df, ranges)
    if not keys:
        return df.agg(*aggs).first()
    per_key = df.groupBy(*keys).agg(*aggs)
    combine = []
    for name in per_key.columns:
        if name in keys:
            continue
        if name.startswith("_min_"):
            combine.append(F.min(name).alias(name))
        elif name.startswith("_max_"):
            combine.append(F.max(name).alias(name))
        else:
            combine.append(F.coalesce(F.sum(name), F.lit(0)).alias(name))
    combine.append(
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).cast("long").alias("_dups")
    )
    return per_key.agg(*combine).first()


def run_suite(df: DataFrame, suite: Suite, parents: dict[str, DataFrame] | None = None) -> list[CheckResult]:
    """Evaluate a suite against ``df``; returns the check results in rule order.

    Row count, null-rate, range and the first duplicate rule share one pass
    over the table; the small result row is read back to word the details.
    """
    ranges = [r for r in suite.rules if isinstance(r, RangeRule)]
    duplicate_rules = [r for r in suite.rules if isinstance(r, DuplicateRule)]
    fused_keys = [k for k in duplicate_rules[0].keys if k in df.columns] if duplicate_rules else []
    profile = table_profile(df, ranges, fused_keys)
    rows = profile["_rows"]
    results: list[CheckResult] = []
    name = suite.dataset
    for rule in suite.rules:
        if isinstance(rule, RowCountRule):
            status = PASS if rows >= rule.min_rows else FAIL
            results.append(
                CheckResult(name, "row_count", status, f"Expected >= {rule.min_rows:,}, got {rows:,}", float(rows))
            )
        elif isinstance(rule, NullRateRule):
            flagged = []
            for i, c in enumerate(df.columns):
                rate = profile[f"_null_{i}"] / rows if rows else 0.0
                if rate > rule.threshold:
                    flagged.append(
                        CheckResult(
                            name,
                            f"null_rate_{c}",
                            WARN,
                            f"Column '{c}' is {rate:.1%} null (threshold: {rule.threshold:.0%})",
                            rate,
                        )
                    )
            results.extend(
                flagged
                or [CheckResult(name, "null_rates", PASS, f"All columns below {rule.threshold:.0%} null threshold", 0.0)]
            )
        elif isinstance(rule, DuplicateRule):
            keys = [k for k in rule.keys if k in df.columns]
            if not keys:
                results.append(CheckResult(name, "duplicates", WARN, f"No key columns found among {list(rule.keys)}"))
                continue
            n = profile["_dups"] if keys == fused_keys else duplicate_rows(df, keys).first()["duplicates"]
            status = WARN if n > 0 else PASS
            results.append(CheckResult(name, "duplicates", status, f"{n} duplicate rows on key {keys}", float(n)))
        elif isinstance(rule, RangeRule):
            check = f"range_{rule.column}"
            if rule.column not in df.columns:
                results.append(CheckResult(name, check, WARN, f"Column '{rule.column}' not found"))
                continue
            j = ranges.index(rule)
            out, lo, hi = profile[f"_out_{j}"], profile[f"_min_{j}"], profile[f"_max_{j}"]
            status = WARN if out > 0 else PASS
            detail = (
                f"{out} values outside [{_fmt_bound(rule.lower)}, {_fmt_bound(rule.upper)}] "
                f"(actual range: [{_fmt_2f(lo)}, {_fmt_2f(hi)}])"
            )
            results.append(CheckResult(name, check, status, detail, float(out)))
        elif isinstance(rule, ReferentialRule):
            check = f"ref_integrity_{rule.parent_name}"
            parent = (parents or {}).get(rule.parent_name)
            if parent is None or rule.column not in df.columns or rule.parent_column not in parent.columns:
                results.append(CheckResult(name, check, WARN, "Key column or parent table not found"))
                continue
            r = referential_check(df, rule.column, parent, rule.parent_column, rule.parent_name, rule.pct).first()
            detail = f"{r['orphan_keys']} orphan keys ({r['orphan_pct']:.1f}%) not found in {rule.parent_name}"
            results.append(CheckResult(name, check, r["status"], detail, r["orphan_pct"]))
        else:
            raise TypeError(f"unknown rule {rule!r}")
    return results


def dataset_status(results: Sequence[CheckResult]) -> str:
    """Worst status among a table's checks; PASS when there are none."""
    worst = PASS
    for r in results:
        if SEVERITY[r.status] > SEVERITY[worst]:
            worst = r.status
    return worst


def overall_status(results: Sequence[CheckResult]) -> str:
    """FAIL when any check failed, PASS otherwise; warnings do not fail."""
    return FAIL if any(r.status == FAIL for r in results) else PASS


RESULT_SCHEMA = "seq int, dataset string, check string, status string, detail string, value double"


def results_frame(spark, results: Sequence[CheckResult]) -> DataFrame:
    """The check results as a DataFrame, numbered in reporting order."""
    rows = [(i + 1, r.dataset, r.check, r.status, r.detail, r.value) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def status_rollup(results: DataFrame) -> DataFrame:
    """Per dataset: the worst status of its checks."""
    severity = (
        F.when(F.col("status") == FAIL, F.lit(2)).when(F.col("status") == WARN, F.lit(1)).otherwise(F.lit(0))
    )
    worst = F.max(severity)
    return results.groupBy("dataset").agg(
        F.when(worst == 2, F.lit(FAIL)).when(worst == 1, F.lit(WARN)).otherwise(F.lit(PASS)).alias("status"),
        F.count(F.lit(1)).alias("checks"),
    )
