"""Judging raw extracts before they are used: the gate in front of the transform stage, and
the two routes by which spending data arrive held against each other."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from carepulse.functions.fingerprint import row_fingerprint
from carepulse.functions.parsing import is_decimal_text, pad_identifier, parse_decimal
from carepulse.operators.quality import DEFAULT_NULL_THRESHOLD, FAIL, PASS, WARN
from carepulse.plans.audits import NUMERIC_TEXT_COLUMNS
from carepulse.plans.timely import ED_VOLUME_MEASURE

#: The least rows that each extract must have.
MIN_EXTRACT_ROWS = {
    "hospital_general_info": 4_000,
    "readmissions": 10_000,
    "timely_effective_care": 50_000,
    "medicare_spending": 3_000,
    "complications_deaths": 10_000,
}
#: Texts that say why a number isn't given, and the share of repeated rows that is still usual.
SUPPRESSED = ("Not Available", "N/A", "Too Few to Report")
USUAL_REPEATS = 0.01
_LINE = "source_line"


class RejectedExtractsError(RuntimeError):
    """Raised when an extract fails the gate; ``failed`` names those that do."""

    def __init__(self, failed: list[str]) -> None:
        self.failed = failed
        super().__init__(f"rejected extract(s): {', '.join(failed)}")


def _profile(df: DataFrame, name: str) -> DataFrame:
    """One row of counts, from one scan.

    Rows are grouped by a fingerprint.  Equal rows have the same nulls and the same
    mistyped values, so a group carries these once, and only that is shuffled.
    """
    mistyped = F.lit(0)
    for c in set(NUMERIC_TEXT_COLUMNS[name]) & set(df.columns):
        wrong = F.col(c).isNotNull() & ~is_decimal_text(c) & ~F.col(c).isin(*SUPPRESSED)
        if c == "score" and "measure_id" in df.columns:
            wrong &= ~F.col("measure_id").eqNullSafe(ED_VOLUME_MEASURE)
        mistyped += wrong.cast("int")
    columns = [c for c in df.columns if c != _LINE]  # the line tells repeated rows apart and is never null
    key = row_fingerprint(columns, [f.name for f in df.schema if isinstance(f.dataType, TimestampType)])
    rows = df.select(key.alias("key"), F.array(*[F.col(c).isNull() for c in columns]).alias("nulls"), mistyped.alias("mistyped"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.first("nulls").alias("nulls"), F.first("mistyped").alias("mistyped"))
    total = F.coalesce(F.sum("n"), F.lit(0))
    sparse = [F.coalesce(F.sum(F.when(F.col("nulls")[i], F.col("n"))) / F.sum("n") > DEFAULT_NULL_THRESHOLD, F.lit(False)) for i in range(len(columns))]
    return groups.agg(
        F.lit(name).alias("dataset"),
        total.alias("rows"),
        (total - F.count("*")).alias("repeated_rows"),
        reduce(lambda a, b: a + b, [s.cast("int") for s in sparse]).alias("sparse_columns"),
        F.coalesce(F.sum(F.col("n") * F.col("mistyped")), F.lit(0)).alias("mistyped_values"),
    )


def gate_raw_extracts(spark: SparkSession, extracts: Mapping[str, DataFrame | None], min_rows: Mapping[str, int] = MIN_EXTRACT_ROWS) -> DataFrame:
    """Judges the extracts named in ``min_rows``; one that is missing counts as empty.

    An extract with too few rows fails.  Unusually many repeated rows, columns that are
    mostly null and texts where numbers belong are warnings.  ``admitted`` tells on every
    row whether none failed.
    """
    counts = "dataset string, rows long, repeated_rows long, sparse_columns int, mistyped_values long"
    missing = spark.createDataFrame([(name, 0, 0, 0, 0) for name in min_rows if extracts.get(name) is None], counts)
    judged = reduce(DataFrame.unionByName, [_profile(df, name) for name, df in extracts.items() if df is not None and name in min_rows], missing)
    least = F.create_map(*[F.lit(x) for pair in min_rows.items() for x in pair])[F.col("dataset")]
    odd = (F.col("repeated_rows") > F.col("rows") * USUAL_REPEATS) | (F.col("sparse_columns") > 0) | (F.col("mistyped_values") > 0)
    status = F.when(F.col("rows") < least, FAIL).when(odd, WARN).otherwise(PASS)
    results = [(*r, r["status"] != FAIL) for r in judged.withColumn("status", status).collect()]  # one row per extract
    admitted = all(r[-1] for r in results)
    return spark.createDataFrame([(*r[:-1], admitted) for r in results], f"{counts}, status string, admitted boolean")


def require_admitted(gate: DataFrame) -> None:
    """What a scheduler calls between landing and transforming: raises
    ``RejectedExtractsError`` if an extract failed."""
    failed = sorted(r["dataset"] for r in gate.where(F.col("status") == FAIL).collect())
    if failed:
        raise RejectedExtractsError(failed)


def spending_source_reconciliation(records: DataFrame, extract: DataFrame) -> DataFrame:
    """Per hospital, whether the paged interface and the downloaded extract give the same scores.

    Both sources are first reduced to the different scores of each hospital, compared as
    numbers, with how often each source has them.
    """

    def scores(rows: DataFrame, source: str) -> DataFrame:
        own = [F.lit(int(source == name)).alias(name) for name in ("api", "extract")]
        return rows.select(pad_identifier("facility_id").alias("facility_id"), parse_decimal("score").alias("score"), *own)

    both = scores(records, "api").unionByName(scores(extract, "extract")).where(F.col("facility_id").isNotNull())
    each = both.groupBy("facility_id", "score").agg(F.sum("api").alias("api"), F.sum("extract").alias("extract"))
    known, in_api, in_extract = F.col("score").isNotNull(), F.col("api") > 0, F.col("extract") > 0
    found = each.groupBy("facility_id").agg(
        F.sum("api").alias("api_records"),
        F.sum("extract").alias("extract_rows"),
        F.count_if(known & in_api).alias("api_scores"),
        F.count_if(known & in_extract).alias("extract_scores"),
        F.count_if(known & in_api & in_extract).alias("shared_scores"),
    )
    same = (F.col("api_scores") == F.col("shared_scores")) & (F.col("extract_scores") == F.col("shared_scores"))
    status = F.when(F.col("extract_rows") == 0, "only_api").when(F.col("api_records") == 0, "only_extract").when(same, "agree").otherwise("differ")
    return found.withColumn("status", status)
