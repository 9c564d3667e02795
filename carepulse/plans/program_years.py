"""Readmission-reduction program across years.

The current readmissions extract is the latest program year; the history
extract carries earlier years.  Rows are first reduced to one row per
(facility, year) with its penalty flag; every per-hospital question is then
asked of that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.parsing import pad_identifier, parse_decimal

# Fiscal year of the current readmissions extract.
CURRENT_FISCAL_YEAR = 2025


def program_rows(current: DataFrame, history: DataFrame, current_year: int = CURRENT_FISCAL_YEAR) -> DataFrame:
    """All program years in one table: fiscal_year, padded facility_id,
    measure_name and the parsed ratio."""
    def shape(df: DataFrame, year) -> DataFrame:
        return df.select(
            year.cast("int").alias("fiscal_year"),
            pad_identifier("facility_id").alias("facility_id"),
            "measure_name",
            parse_decimal("excess_readmission_ratio").alias("excess_readmission_ratio"),
        )

    return shape(history, F.col("fiscal_year")).unionByName(shape(current, F.lit(current_year)))


def facility_years(rows: DataFrame) -> DataFrame:
    """One row per (facility, year) reported, with ``penalized``: any ratio
    above 1.0 that year."""
    return (
        rows.where(F.col("facility_id").isNotNull() & F.col("fiscal_year").isNotNull())
        .groupBy("facility_id", "fiscal_year")
        .agg(F.coalesce(F.bool_or(F.col("excess_readmission_ratio") > 1.0), F.lit(False)).alias("penalized"))
    )


def penalty_persistence(rows: DataFrame) -> DataFrame:
    """Per facility: years reported and penalized, first and last year, the
    current run of consecutive penalized years and whether every reported
    year (three or more) was penalized.

    The window is over a facility's years only, at most one row per year.
    """
    years = facility_years(rows)
    latest_first = Window.partitionBy("facility_id").orderBy(F.col("fiscal_year").desc())
    whole = Window.partitionBy("facility_id")
    ranked = years.select(
        "facility_id",
        "fiscal_year",
        "penalized",
        F.row_number().over(latest_first).alias("_k"),
        F.sum((~F.col("penalized")).cast("int")).over(
            latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("_breaks"),
        F.max("fiscal_year").over(whole).alias("_last"),
    )
    in_streak = (F.col("_breaks") == 0) & (F.col("fiscal_year") == F.col("_last") - F.col("_k") + 1)
    out = ranked.groupBy("facility_id").agg(
        F.count(F.lit(1)).cast("int").alias("years_reported"),
        F.count_if(F.col("penalized")).cast("int").alias("years_penalized"),
        F.min("fiscal_year").cast("int").alias("first_year"),
        F.max("fiscal_year").cast("int").alias("last_year"),
        F.count_if(in_streak).cast("int").alias("current_streak"),
    )
    return out.withColumn(
        "persistent",
        (F.col("years_penalized") == F.col("years_reported")) & (F.col("years_reported") >= 3),
    )


def readmission_trend_by_condition(rows: DataFrame) -> DataFrame:
    """Per program year and condition: rows with a ratio, hospitals, mean
    ratio, share above 1.0 and maximum ratio."""
    ratio = F.col("excess_readmission_ratio")
    return (
        rows.where(ratio.isNotNull())
        .groupBy("fiscal_year", "measure_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("facility_id").alias("hospitals"),
            F.avg(ratio).alias("mean_err"),
            F.avg((ratio > 1.0).cast("double")).alias("share_above_1"),
            F.max(ratio).alias("max_err"),
        )
    )


def penalty_transitions(rows: DataFrame) -> DataFrame:
    """Hospitals entering, leaving or staying in penalty between consecutive
    program years (facilities reported in both years)."""
    years = facility_years(rows)
    previous = years.select(
        "facility_id",
        (F.col("fiscal_year") + 1).alias("fiscal_year"),
        F.col("penalized").alias("was_penalized"),
    )
    pairs = years.withColumnRenamed("penalized", "now_penalized").join(
        previous, on=["facility_id", "fiscal_year"], how="inner"
    )
    return pairs.groupBy("fiscal_year", "was_penalized", "now_penalized").agg(
        F.count(F.lit(1)).alias("hospitals")
    )
