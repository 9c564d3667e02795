"""How timely-care scores change: by later corrections, and from period to period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.lookups import LESS_IS_BETTER
from carepulse.functions.parsing import pad_identifier, parse_decimal, parse_extract_date
from carepulse.plans.timely import ED_VOLUME_MEASURE, MEASUREMENT_KEY, current_measurements

DAYS_PER_YEAR = 365.25


def score_restatements(raw: DataFrame) -> DataFrame:
    """Per measure and period, how far corrections moved the scores first published.

    The first and the current version of a measurement are picked in one aggregation: the
    row landed first and the one landed last, the greatest score text of tied rows.
    """
    versions = raw.withColumn("facility_id", pad_identifier("facility_id")).groupBy(*MEASUREMENT_KEY)
    versions = versions.agg(
        F.max(F.struct(-F.unix_micros("landed_at"), "score"))["score"].alias("_first"),
        F.max(F.struct("landed_at", "score"))["score"].alias("_current"),
    )
    versions = versions.withColumns({"_before": parse_decimal("_first"), "_now": parse_decimal("_current")})
    before, now = F.col("_before"), F.col("_now")
    return versions.groupBy("measure_id", "end_date").agg(
        F.count("*").alias("measurements"),
        F.count_if(~F.col("_first").eqNullSafe(F.col("_current"))).alias("restated"),
        F.count_if(now > before).alias("raised"),
        F.count_if(now < before).alias("lowered"),
        F.count_if(before.isNull() & now.isNotNull()).alias("newly_scored"),
        F.count_if(before.isNotNull() & now.isNull()).alias("withdrawn"),
        F.avg(F.when(now != before, F.abs(now - before))).alias("mean_abs_change"),
    )


def hospital_score_trends(raw: DataFrame) -> DataFrame:
    """Per hospital and measure, how fast its current scores improve over all periods.

    ``gain_per_year`` is the slope of the least-squares line through the scores, turned
    where less is better, so that a positive value always means improvement.  It takes
    scores on two different dates at least.
    """
    day = F.unix_date(parse_extract_date("end_date"))
    points = current_measurements(raw.where(F.col("measure_id") != ED_VOLUME_MEASURE), [], versions=False)
    points = points.withColumn("_day", day).where(F.col("score_numeric").isNotNull() & F.col("_day").isNotNull())
    lines = points.groupBy("facility_id", "measure_id").agg(
        F.count("*").alias("points"),
        (F.regr_slope("score_numeric", "_day") * DAYS_PER_YEAR).alias("_slope"),
        (F.min("_day") < F.max("_day")).alias("_several"),
    )
    gain = F.when(F.col("measure_id").isin(*LESS_IS_BETTER), -F.col("_slope")).otherwise(F.col("_slope"))
    return lines.where("_several").select(
        "facility_id", "measure_id", "points", F.when(F.abs(gain) <= 1e-9, 0.0).otherwise(gain).alias("gain_per_year")
    )
