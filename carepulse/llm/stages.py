"""Corpus stages: functions of ``(spark, docs, folder)`` that return the documents kept.

All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import decontamination, mixing, near_duplicates, quality, sharding
from carepulse.llm.columns import set_aside

LEAST_QUALITY = 0.3
#: Wanted shares of the languages' tokens.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
SHARDS = 16


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts whose probability of being good is below ``LEAST_QUALITY``."""
    ensemble = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    packed, unpacked = set_aside(docs, "text")
    return unpacked(quality.score_quality(packed, ensemble).where(F.col("score") >= LEAST_QUALITY))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_unseen_by_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats documents of scarce languages until the shares are as wanted; drops none."""
    model = mixing.fit_domains(docs, "lang")
    return mixing.mix_domains(docs, model, LANGUAGE_WEIGHTS, least=1.0)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds ``shard`` and ``slot``."""
    return sharding.assign_shards(docs, sharding.balanced_tree(SHARDS))
